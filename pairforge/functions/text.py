"""Text cleaning and string scalars as native Spark Column expressions.

Whitespace follows Python's ``str.isspace`` (it includes U+001C..U+001F and
U+3000 but not U+200B), because the corpora were produced by tools that split
and strip that way.  Java's ``\\s`` is ASCII-only and Spark's ``trim`` strips
only U+0020, so the class is spelled out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which Python's str.isspace() is true.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WS_RUN = WS_CLASS + "+"
_STRIP = "^" + WS_RUN + "|" + WS_RUN + "$"

# Punctuation deleted (not blanked) by the cleaning step, in its written order:
# . , ! ? ; : " ' - ( ) [ ] { } < > @ # $ % ^ & * + = | \ ~ ` /
PUNCT_CLASS = "[.,!?;:\"'\\-()\\[\\]{}<>@#$%^&*+=|\\\\~`/]"
# The extended cleaner also deletes the danda U+0964.
PUNCT_EXT_CLASS = "[.,!?;:\"'\\-()\\[\\]{}<>@#$%^&*+=|\\\\~`/\\u0964]"

SINHALA_CLASS = "[\\u0D80-\\u0DFF]"
# An English word: 2+ ASCII letters not touching a letter of any script, a
# digit or an underscore (Sinhala vowel signs are marks, so they do not block).
ENGLISH_WORD = "(?<![\\p{L}\\p{N}_])[a-zA-Z]{2,}(?![\\p{L}\\p{N}_])"

# Sentence delimiters: . ! ? U+17D4 U+104B U+104A or a run of 2+ line feeds.
SENTENCE_DELIMS = "[.!?\\u17D4\\u104B\\u104A]|\\n\\n+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions referenced inside higher-order-function lambdas are evaluated
    again for every element; binding them first keeps per-row work linear."""
    return F.get(F.transform(F.array(value), body), 0)


def strip_ws(c) -> Column:
    """Strip leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.regexp_replace(col_of(c), _STRIP, "")


def collapse_ws(c) -> Column:
    """Turn every whitespace run into one space and strip the ends."""
    return F.trim(F.regexp_replace(col_of(c), WS_RUN, " "))


def split_words(c) -> Column:
    """Python ``str.split()``: split on whitespace runs, no empty words.

    Spark compiles the pattern of a split anew for every row, unless it is one
    plain character, but that of a replacement only once."""
    return F.filter(F.split(F.regexp_replace(col_of(c), WS_RUN, " "), " "), lambda w: w != F.lit(""))


def word_count(c) -> Column:
    return F.size(split_words(c))


def remove_punctuation(c) -> Column:
    """Delete punctuation, collapse whitespace, strip."""
    return collapse_ws(F.regexp_replace(col_of(c), PUNCT_CLASS, ""))


def remove_punctuation_ext(c) -> Column:
    """As :func:`remove_punctuation`, also deleting the danda; null becomes ''."""
    return collapse_ws(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), PUNCT_EXT_CLASS, ""))


def contains_sinhala(c) -> Column:
    return F.coalesce(col_of(c).rlike(SINHALA_CLASS), F.lit(False))


def contains_english_word(c) -> Column:
    return F.coalesce(col_of(c).rlike(ENGLISH_WORD), F.lit(False))


def nonempty(c) -> Column:
    """The value unless it is null or the empty string (whitespace counts as content)."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def first_nonempty(*cols) -> Column:
    """First value that is neither null nor ''."""
    return F.coalesce(*[nonempty(c) for c in cols])


def crlf_to_lf(c) -> Column:
    """Text-mode newline handling: CR LF and lone CR become LF."""
    return F.regexp_replace(col_of(c), "\\r\\n?", "\n")


def nfc(c) -> Column:
    """Unicode NFC.

    Rows made only of ASCII, Sinhala and zero-width joiners need just the four
    Sinhala vowel-sign compositions, done with plain ``replace``; any other row
    goes through the JVM's ICU normalizer.  Both paths stay inside the JVM.
    """
    c = col_of(c)
    sinhala = c
    # Canonical compositions of the Sinhala two-part vowel signs, in the order
    # that also composes U+0DD9 U+0DCF U+0DCA into U+0DDD.
    for a, b in (
        ("\u0dd9\u0dca", "\u0dda"),
        ("\u0dd9\u0dcf", "\u0ddc"),
        ("\u0dd9\u0ddf", "\u0dde"),
        ("\u0ddc\u0dca", "\u0ddd"),
    ):
        sinhala = F.replace(sinhala, F.lit(a), F.lit(b))
    icu = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike("[^\\x00-\\x7F\\u0D80-\\u0DFF\\u200C\\u200D]"), icu).otherwise(sinhala)


def normalize_code_mixed(c) -> Column:
    """Scoring normal form: null to '', NFC, lower case, keep only Sinhala,
    ZWJ, a-z, 0-9 and whitespace (everything else becomes a space), collapse
    whitespace, strip."""
    t = F.lower(nfc(F.coalesce(col_of(c), F.lit(""))))
    keep = "[^\\u0D80-\\u0DFF\\u200Da-z0-9\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
    return collapse_ws(F.regexp_replace(t, keep, " "))


def preview(c, k: int = 80) -> Column:
    """The text if it has at most k code points, else its first k plus '...'."""
    c = col_of(c)
    return F.when(F.length(c) > k, F.concat(F.substring(c, 1, k), F.lit("..."))).otherwise(c)


def chars(c) -> Column:
    """Array of the code points of a string ('' gives an empty array)."""
    c = col_of(c)
    return F.when(F.length(c) == 0, F.array().cast("array<string>")).otherwise(F.split(c, ""))


def word_change(noisy: Column, clean: Column) -> Column:
    """How a noisy word differs from the clean one, as (kind, clean_part, noisy_part).

    One character may be substituted, deleted or inserted, or two neighbours
    swapped; the parts are the characters concerned.  Equal words are 'same',
    all others 'other', both without parts.
    """
    def tail(word: Column, at) -> Column:
        return F.substr(word, F.lit(at) if isinstance(at, int) else at)

    def change(kind: str, clean_part=F.lit(""), noisy_part=F.lit("")) -> Column:
        return F.struct(F.lit(kind).alias("kind"), clean_part.alias("clean_part"), noisy_part.alias("noisy_part"))

    def compared(at: Column) -> Column:  # 1-based place of the first difference
        one, two = F.lit(1), F.lit(2)
        c, n = F.substr(clean, at, one), F.substr(noisy, at, one)
        cc, nn = F.substr(clean, at, two), F.substr(noisy, at, two)
        longer = F.length(clean) - F.length(noisy)
        return (F.when(at == 0, change("same"))
                .when((longer == 0) & (tail(clean, at + 1) == tail(noisy, at + 1)), change("substitute", c, n))
                .when((longer == 1) & (tail(clean, at + 1) == tail(noisy, at)), change("delete", c))
                .when((longer == -1) & (tail(clean, at) == tail(noisy, at + 1)), change("insert", noisy_part=n))
                .when((longer == 0) & (cc == F.reverse(nn)) & (tail(clean, at + 2) == tail(noisy, at + 2)), change("swap", cc, nn))
                .otherwise(change("other")))

    differs = F.zip_with(chars(clean), chars(noisy), lambda a, b: ~a.eqNullSafe(b))
    return let(F.array_position(differs, True).cast("int"), compared)
