"""Seeded error injection as native Spark Column expressions.

Every operator maps a word (or a word array / chunk) Column to its noisy form
using only built-in functions and higher-order functions (``transform``,
``filter``, ``aggregate``), so the work stays in the JVM and parallelises like
any projection.  Random decisions come from :class:`~pairforge.functions.draws.Draws`,
keyed by the row key, the error step and a slot name; per-position coins add
the position to the slot.

A value that is used more than once, or inside a lambda, is bound with ``let``:
otherwise it is worked out again at every use and for every element.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairforge.functions import tables as T
from pairforge.functions.draws import Draws, pick
from pairforge.functions.text import chars, contains_sinhala, let, split_words, strip_ws

# ---------------------------------------------------------------------------
# small string helpers

def _sub(w: Column, pos1, length=None) -> Column:
    """1-based code-point substring; ``length`` None means to the end."""
    pos1 = pos1 if isinstance(pos1, Column) else F.lit(pos1)
    if length is None:
        return F.substr(w, pos1)
    length = length if isinstance(length, Column) else F.lit(length)
    return F.substr(w, pos1, length)


def _head(w: Column, n) -> Column:
    """First n code points (n may be 0)."""
    return F.when(n <= F.lit(0), F.lit("")).otherwise(_sub(w, F.lit(1), n))


def _idx(u: Column, n) -> Column:
    """0-based index uniform over n choices."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.floor(u * n).cast("int")


def replace_first(w: Column, a: Column, b: Column) -> Column:
    """Replace the first occurrence of ``a`` (known to occur) by ``b``."""
    return let(F.instr(w, a), lambda k: F.concat(_head(w, k - 1), b, _sub(w, k + F.length(a))))


def _first(items: Column, pred) -> Column:
    """0-based index of the first item where pred(item, index) holds, -1 if none."""
    found = F.filter(F.transform(items, lambda x, i: F.when(pred(x, i), i)), lambda i: i.isNotNull())
    return F.coalesce(F.get(found, F.lit(0)), F.lit(-1))


def _in(letters, c: Column) -> Column:
    """Whether a character is one of the letters; faster in a string than in an array."""
    return F.coalesce(F.instr(F.lit("".join(x for x in letters if len(x) == 1)), c) > 0, F.lit(False))


def _replace_at(w: Column, i: Column, rep: Column) -> Column:
    """Replace the code point at 0-based index i by ``rep``."""
    return F.concat(_head(w, i), rep, _sub(w, i + 2))


# ---------------------------------------------------------------------------
# literal tables as Columns (constant-folded by Catalyst)

_LIT_TABLES: dict = {}


def _lits():
    """The literal tables, built once per JVM gateway: each table is hundreds
    of literal nodes, and every noise expression consults several."""
    key = id(SparkContext._gateway)
    if key not in _LIT_TABLES:
        _LIT_TABLES.clear()
        _LIT_TABLES[key] = _build_lits()
    return _LIT_TABLES[key]


def _build_lits():
    return dict(
        cons=T.str_array(list(T.CONSONANTS)),
        ins_sentence=T.str_array(list(T.CONSONANTS) + T.DIACRITICS_16[:5]),
        ins_dyslexic=T.str_array(list(T.CONSONANTS) + T.DIACRITICS_20),
        diac16_first8=T.str_array(T.DIACRITICS_16[:8]),
        phon=T.list_map(T.PHONETIC_CONFUSIONS),
        dc11=T.list_map(T.DIACRITIC_CONFUSIONS_11),
        dc13=T.list_map(T.DIACRITIC_CONFUSIONS_13),
        sound=T.list_map(T.SOUND_CONFUSIONS),
        shape=T.list_map(T.SHAPE_CONFUSIONS),
        prenasal=T.list_map(T.PRENASAL_CONFUSIONS),
        multi=T.pair_array(T.MULTI_CHAR_CONFUSIONS),
        enc=T.pair_array(T.ENCODING_SWAPS),
        add7=T.str_array(T.ADD_SIGNS_7),
        app4=T.str_array(T.APPEND_SIGNS_4),
        particles=T.str_array(T.PARTICLES),
        homo=T.str_map(T.HOMOPHONES),
        ft_ins=T.str_array(list(T.FT_INSERT_CHARS)),
        ft_chain=T.str_map(T.FT_DIACRITIC_CHAIN),
    )


# ---------------------------------------------------------------------------
# word-level operators

def spelling_error(w: Column, d: Draws, alphabet: str = "sentence", guard_all: bool = False) -> Column:
    """Substitute, delete, insert, swap or double one character (uniform).

    Substitute, delete and swap need 2+ characters; with ``guard_all`` every
    kind leaves words under 2 characters unchanged.
    """
    L = _lits()
    ins_set = L["ins_sentence"] if alphabet == "sentence" else L["ins_dyslexic"]

    def changed(w: Column, kind: Column) -> Column:
        n = F.length(w)
        at = lambda choices, body: let(_idx(d("sp_pos"), choices), body)
        substitute = at(n, lambda i: _replace_at(w, i, pick(L["cons"], d("sp_char"))))
        delete = at(n, lambda i: F.concat(_head(w, i), _sub(w, i + 2)))
        insert = at(n + 1, lambda i: F.concat(_head(w, i), pick(ins_set, d("sp_char")), _sub(w, i + 1)))
        swap = at(n - 1, lambda i: F.concat(_head(w, i), _sub(w, i + 2, 1), _sub(w, i + 1, 1), _sub(w, i + 3)))
        double = at(n, lambda i: F.concat(_head(w, i + 1), _sub(w, i + 1)))
        short = n < 2
        if guard_all:
            return (F.when(short, w).when(kind == 0, substitute).when(kind == 1, delete)
                    .when(kind == 2, insert).when(kind == 3, swap).otherwise(double))
        return (F.when(kind == 2, F.when(n == 0, w).otherwise(insert))
                .when(kind == 4, F.when(n == 0, w).otherwise(double))
                .when(short, w)
                .when(kind == 0, substitute).when(kind == 1, delete).otherwise(swap))

    return let(w, lambda w: let(_idx(d("sp_kind"), 5), lambda kind: changed(w, kind)))


def _removed_at(w: Column, found: Column) -> Column:
    """Drop the character at an index, if there is one and others are left."""
    rest = let(found, lambda j: F.when(j < 0, w).otherwise(F.concat(_head(w, j), _sub(w, j + 2))))
    return let(rest, lambda rest: F.when(rest == F.lit(""), w).otherwise(rest))


def diacritic_error(w: Column, d: Draws) -> Column:
    """Remove one vowel sign, replace confusable ones, or add one (uniform)."""
    L = _lits()

    def changed(w: Column, cs: Column, kind: Column) -> Column:
        n = F.length(w)
        # remove: the first sign whose own coin is < 0.5; never an empty word
        removed = _removed_at(w, _first(cs, lambda c, i: _in(T.DIACRITICS_16, c) & (d("di_rm", i) < 0.5)))
        # replace: every confusable sign with p 0.4
        replaced = F.array_join(F.transform(cs, lambda c, i: F.when(
            _in(T.DIACRITIC_CONFUSIONS_11, c) & (d("di_rp", i) < 0.4),
            pick(F.try_element_at(L["dc11"], c), d("di_rpc", i))).otherwise(c)), "")
        # add: after the first consonant not followed by a sign whose coin is < 0.3
        bare = _first(cs, lambda c, i: _in(T.CONSONANTS, c) & (d("di_ad", i) < 0.3) & F.when(
            i + 1 >= n, F.lit(True)).otherwise(~_in(T.DIACRITICS_16, F.try_element_at(cs, i + 2))))
        added = let(bare, lambda k: F.when(k < 0, w).otherwise(
            F.concat(_head(w, k + 1), pick(L["diac16_first8"], d("di_adc")), _sub(w, k + 2))))
        return F.when(n < 1, w).when(kind == 0, removed).when(kind == 1, replaced).otherwise(added)

    # every table of signs and letters is Sinhala, so other words have nothing to change
    return let(w, lambda w: F.when(~contains_sinhala(w), w).otherwise(let(
        chars(w), lambda cs: let(_idx(d("di_kind"), 3), lambda kind: changed(w, cs, kind)))))


def _place_of(letters, w: Column, u: Column) -> Column:
    """0-based place of one of the letters in a word, drawn from all their
    places; the word's length if it has none.

    The word is cut at the letters, all turned into the same one first: a few
    plain string functions for each word, not for each character."""
    letters = "".join(letters)
    same = letters[0]
    marked = F.translate(w, letters, same * len(letters))
    nth = _idx(u, F.size(F.split(marked, same)) - 1) + 1
    return F.length(F.call_function("substring_index", marked, F.lit(same), nth))


def _confused(w: Column, i: Column, others, u: Column) -> Column:
    """Replace the letter c at 0-based index i by one of ``others(c)``; null without any."""
    return _replace_at(w, i, pick(others(_sub(w, i + 1, 1)), u))


def phonetic_place(w: Column, d: Draws) -> Column:
    """Place of the letter that :func:`phonetic_error` swaps."""
    return _place_of(T.PHONETIC_CONFUSIONS, w, d("ph_pos"))


def phonetic_error(w: Column, d: Draws, place: Column | None = None) -> Column:
    """Swap one confusable letter for a sound-alike; without one, a diacritic error.

    ``place`` is a column with the :func:`phonetic_place` of the word, for
    callers that have one."""
    def changed(w: Column, i: Column) -> Column:
        swapped = _confused(w, i, lambda c: F.try_element_at(_lits()["phon"], c), d("ph_rep"))
        return F.coalesce(swapped, diacritic_error(w, d))

    if place is not None:
        return changed(w, place)
    return let(w, lambda w: let(phonetic_place(w, d), lambda i: changed(w, i)))


def dyslexic_diacritic_error(w: Column, d: Draws) -> Column:
    """Dyslexic vowel-sign error: remove (p .6), replace the first confusable
    (p .6), or add after a bare consonant (p .5) with an append fallback."""
    L = _lits()

    def changed(w: Column, cs: Column, kind: Column) -> Column:
        n = F.length(w)
        removed = _removed_at(w, _first(cs, lambda c, i: _in(T.DIACRITICS_20, c) & (d("dd_rm", i) < 0.6)))
        confusable = _first(cs, lambda c, i: _in(T.DIACRITIC_CONFUSIONS_13, c) & (d("dd_rp", i) < 0.6))
        replaced = let(confusable, lambda r: F.when(r < 0, w).otherwise(
            _replace_at(w, r, pick(F.try_element_at(L["dc13"], F.try_element_at(cs, r + 1)), d("dd_rpc")))))
        bare = _first(cs, lambda c, i: (i < n - 1) & _in(T.CONSONANTS, c)
                                       & ~_in(T.DIACRITICS_20, F.try_element_at(cs, i + 2)) & (d("dd_ad", i) < 0.5))
        added = let(bare, lambda k: F.when(k < 0, F.concat(w, pick(L["app4"], d("dd_app")))).otherwise(
            F.concat(_head(w, k + 1), pick(L["add7"], d("dd_adc")), _sub(w, k + 2))))
        return F.when(n < 1, w).when(kind == 0, removed).when(kind == 1, replaced).otherwise(added)

    return let(w, lambda w: let(chars(w), lambda cs: let(_idx(d("dd_kind"), 3), lambda kind: changed(w, cs, kind))))


def rule_confusion_error(w: Column, d: Draws) -> Column:
    """Multi-letter confusion (p .6 when present), else a sound/shape confusable
    letter replaced uniformly over its distinct alternatives."""
    L = _lits()
    empty = F.array().cast("array<string>")

    def several(w: Column, multi: Column) -> Column:
        return let(pick(multi, d("ru_mp")), lambda mp: replace_first(w, mp["a"], mp["b"]))

    def one(w: Column) -> Column:
        cands = lambda c: F.array_distinct(F.concat(F.coalesce(F.try_element_at(L["sound"], c), empty),
                                                    F.coalesce(F.try_element_at(L["shape"], c), empty)))
        return F.coalesce(let(_place_of([*T.SOUND_CONFUSIONS, *T.SHAPE_CONFUSIONS], w, d("ru_pos")),
                              lambda i: _confused(w, i, cands, d("ru_rep"))), w)

    def changed(w: Column, multi: Column) -> Column:
        return (F.when(F.length(w) < 1, w)
                .when((F.size(multi) > 0) & (d("ru_m") < 0.6), several(w, multi))
                .otherwise(one(w)))

    return let(w, lambda w: let(F.filter(L["multi"], lambda p: F.instr(w, p["a"]) > 0), lambda multi: changed(w, multi)))


def prenasal_error(w: Column, d: Draws) -> Column:
    """Replace one prenasalized letter by its obstruent partner or back."""
    return let(w, lambda w: F.coalesce(let(_place_of(T.PRENASAL_CONFUSIONS, w, d("pn_pos")), lambda i: _confused(
        w, i, lambda c: F.try_element_at(_lits()["prenasal"], c), d("pn_rep"))), w))


def encoding_error(w: Column, d: Draws) -> Column:
    """Rendering noise: swap a pattern, append a stray virama, or double a sign."""
    L = _lits()

    def swapped(w: Column, cands: Column) -> Column:
        drawn = let(pick(cands, d("en_pair")), lambda cp: replace_first(w, cp["a"], cp["b"]))
        first = F.try_element_at(F.filter(L["multi"], lambda p: F.instr(w, p["a"]) > 0), F.lit(1))
        return F.when(F.size(cands) > 0, drawn).otherwise(let(
            first, lambda m: F.when(m.isNotNull(), replace_first(w, m["a"], m["b"])).otherwise(w)))

    def doubled(w: Column, diacs: Column) -> Column:
        at = lambda dd: let(F.instr(w, dd), lambda k: F.concat(_head(w, k - 1), dd, _sub(w, k)))
        return F.when(F.size(diacs) == 0, w).otherwise(let(pick(diacs, d("en_dup")), at))

    def changed(w: Column, kind: Column) -> Column:
        pattern = let(F.filter(L["enc"], lambda p: F.instr(w, p["a"]) > 0), lambda cands: swapped(w, cands))
        virama = F.when(w.endswith(T.VIRAMA), w).otherwise(F.concat(w, F.lit(T.VIRAMA)))
        sign = let(F.filter(chars(w), lambda c: _in(T.DIACRITICS_20, c)), lambda diacs: doubled(w, diacs))
        return (F.when(F.length(w) < 1, w).when(kind == 0, pattern)
                .when(kind == 1, virama).otherwise(sign))

    return let(w, lambda w: let(_idx(d("en_kind"), 3), lambda kind: changed(w, kind)))


def _weight_bounds():
    bounds, acc = [], 0.0
    for name, wgt in T.ERROR_TYPE_WEIGHTS:
        acc += wgt
        bounds.append((name, acc))
    return bounds


def dyslexic_word_error(w: Column, d: Draws) -> Column:
    """One weighted dyslexic error kind for a word containing Sinhala;
    other words are returned unchanged."""
    return let(w, lambda w: let(d("dw_kind"), lambda r: _dyslexic_word_error(w, r, d)))


def _dyslexic_word_error(w: Column, r: Column, d: Draws) -> Column:
    ops = {
        "diacritic": lambda: dyslexic_diacritic_error(w, d),
        "diacritic2": lambda: dyslexic_diacritic_error(w, d),
        "spelling": lambda: spelling_error(w, d, alphabet="dyslexic", guard_all=True),
        "rule": lambda: rule_confusion_error(w, d),
        "prenasal": lambda: prenasal_error(w, d),
        "encoding": lambda: encoding_error(w, d),
    }
    expr = F.when(~contains_sinhala(w), w)
    bounds = _weight_bounds()
    for name, b in bounds[:-1]:
        expr = expr.when(r <= F.lit(b), ops[name]())
    return expr.otherwise(ops[bounds[-1][0]]())


def finetune_word_error(w: Column, kind: Column, d: Draws) -> Column:
    """One of the eight fine-tuning augmentation kinds (index into FT_ERROR_KINDS)."""
    L = _lits()
    cs = chars(w)
    n = F.length(w)
    u = d("ft_pos")
    i = _idx(u, n)
    sw = _idx(u, n - 1)
    swap = F.when(n < 2, w).otherwise(
        F.concat(_head(w, sw), _sub(w, sw + 2, 1), _sub(w, sw + 1, 1), _sub(w, sw + 3)))
    remove = F.when(n < 2, w).otherwise(F.concat(_head(w, i), _sub(w, i + 2)))
    ii = _idx(u, n + 1)
    insert = F.concat(_head(w, ii), pick(L["ft_ins"], d("ft_char")), _sub(w, ii + 1))
    hc = F.try_element_at(cs, i + 1)
    homophone = F.when(n < 1, w).when(_in(T.HOMOPHONES, hc),
                                      _replace_at(w, i, F.try_element_at(L["homo"], hc))).otherwise(w)
    repeat = F.when(n < 1, w).otherwise(F.concat(_head(w, i + 1), _sub(w, i + 1)))
    kept = F.array_join(F.filter(cs, lambda c, k: ~(_in(T.FT_DIACRITICS, c) & (d("ft_rm", k) < 0.5))), "")
    remove_diac = F.when(kept == F.lit(""), w).otherwise(kept)
    replace_diac = F.array_join(F.transform(cs, lambda c, k: F.when(
        _in(T.FT_DIACRITIC_CHAIN, c) & (d("ft_rp", k) < 0.5), F.try_element_at(L["ft_chain"], c)).otherwise(c)), "")
    by_name = {"swap": swap, "remove": remove, "insert": insert, "homophone": homophone,
               "transpose": swap, "repeat": repeat, "remove_diacritic": remove_diac,
               "replace_diacritic": replace_diac}
    expr = None
    for idx, name in enumerate(T.FT_ERROR_KINDS):
        expr = F.when(kind == idx, by_name[name]) if expr is None else expr.when(kind == idx, by_name[name])
    return expr.otherwise(w)


# ---------------------------------------------------------------------------
# sentence / chunk level operators (on word arrays or text)

BOUNDARY_SHARE = 0.12  # of dyslexic errors that join or cut words

def _random_word(ws: Column, u: Column, body) -> Column:
    """``body(j, w)`` for one word w of an array, at the 0-based place j."""
    return let(_idx(u, F.size(ws)), lambda j: let(F.try_element_at(ws, j + 1), lambda w: body(j, w)))


def _set_word(ws: Column, j: Column, new_w: Column) -> Column:
    return let(j, lambda j: F.transform(ws, lambda x, k: F.when(k == j, new_w).otherwise(x)))


def grammar_error(ws: Column, d: Draws) -> Column:
    """Suffix change, neighbour swap, particle drop or particle insert (uniform)
    on a word array; fewer than 2 words stay unchanged."""
    return let(ws, lambda ws: let(_idx(d("gr_kind"), 4), lambda kind: _grammar_error(ws, kind, d)))


def _grammar_error(ws: Column, kind: Column, d: Draws) -> Column:
    n = F.size(ws)

    def other_suffix(w: Column) -> Column:  # of the first one that matches, in written order
        new_w = None
        for suffix, wrong in T.GRAMMAR_SUFFIX_ERRORS:
            val = F.concat(_head(w, F.length(w) - len(suffix)), pick(T.str_array(wrong), d("gr_suffix")))
            cond = w.endswith(suffix)
            new_w = F.when(cond, val) if new_w is None else new_w.when(cond, val)
        return new_w.otherwise(w)

    suffixed = let(_idx(d("gr_word"), n), lambda i: _set_word(ws, i, let(F.try_element_at(ws, i + 1), other_suffix)))
    # swap two neighbours
    swapped = let(_idx(d("gr_swap"), n - 1), lambda s: F.transform(
        ws, lambda x, k: F.when(k == s, F.try_element_at(ws, s + 2)).when(k == s + 1, F.try_element_at(ws, s + 1)).otherwise(x)))
    # drop the first short word whose coin is < 0.3
    short = _first(ws, lambda x, k: (F.length(x) <= 2) & (d("gr_drop", k) < 0.3))
    dropped = let(short, lambda p: F.when(p < 0, ws).otherwise(F.filter(ws, lambda x, k: k != p)))
    # insert a particle at 0..n
    inserted = F.array_insert(ws, _idx(d("gr_ins"), n + 1) + 1, pick(_lits()["particles"], d("gr_particle")))
    return (F.when(n < 2, ws).when(kind == 0, suffixed).when(kind == 1, swapped)
            .when(kind == 2, dropped).otherwise(inserted))


def merge_split_error(text: Column, d: Draws) -> Column:
    """Join two neighbouring words (p .55, needs 2+ words) or cut a word of 4+
    characters at an inner point; tiny chunks stay unchanged."""
    def changed(text: Column, ws: Column) -> Column:
        n = F.size(ws)
        rest = lambda at: F.slice(ws, at, F.greatest(n, F.lit(0)))
        merged = let(_idx(d("ms_pair"), n - 1), lambda i: F.array_join(F.concat(
            F.slice(ws, F.lit(1), i), F.array(F.concat(F.try_element_at(ws, i + 1), F.try_element_at(ws, i + 2))), rest(i + 3)), " "))

        def split(i: Column, w: Column) -> Column:
            cut = (F.lit(1) + F.floor(d("ms_cut") * (F.length(w) - 2))).cast("int")
            parts = let(cut, lambda cut: F.array(_head(w, cut), _sub(w, cut + 1)))
            return F.when(F.length(w) < 4, text).otherwise(F.array_join(F.concat(F.slice(ws, F.lit(1), i), parts, rest(i + 2)), " "))

        return (F.when((n < 2) & (F.length(text) < 4), text).when((n >= 2) & (d("ms_merge") < 0.55), merged)
                .when(n == 0, text).otherwise(_random_word(ws, d("ms_word"), split)))

    return let(text, lambda text: let(split_words(text), lambda ws: changed(text, ws)))


def noisy_sentence(text: Column, k: Column, d: Draws) -> Column:
    """k error steps, each uniform over spelling, phonetic, diacritic (on a
    random word) and grammar (on the sentence); text under 3 characters after
    stripping and k = 0 leave it unchanged.  ``text`` is single-spaced."""
    def step(ws, s):
        ds = d.extend(s)

        def changed(kind):
            new_w = lambda w: (F.when(kind == 0, spelling_error(w, ds))
                               .when(kind == 1, phonetic_error(w, ds))
                               .otherwise(diacritic_error(w, ds)))
            return F.when(kind == 3, grammar_error(ws, ds)).when(F.size(ws) == 0, ws).otherwise(
                _random_word(ws, ds("ns_word"), lambda j, w: _set_word(ws, j, new_w(w))))

        return let(_idx(ds("ns_kind"), 4), changed)

    folded = F.array_join(F.aggregate(F.sequence(F.lit(1), k), split_words(text), step), " ")
    return F.when(_too_short(text, k, 3), text).otherwise(folded)


NOISY_KINDS = ["spelling", "phonetic", "diacritic", "grammar"]  # by the number drawn in noisy_sentence


def noisy_kinds(text: Column, k: Column, d: Draws) -> Column:
    """Kinds of the errors that :func:`noisy_sentence` draws for a text."""
    drawn = F.transform(F.sequence(F.lit(1), k), lambda s: F.try_element_at(
        T.str_array(NOISY_KINDS), _idx(d.extend(s)("ns_kind"), 4) + 1))
    return F.when(_too_short(text, k, 3), F.array().cast("array<string>")).otherwise(drawn)


def _too_short(text: Column, k: Column, least: int) -> Column:
    """Whether a text gets no errors."""
    return text.isNull() | (F.length(strip_ws(text)) < least) | (k <= 0)


def _dyslexic_step(t: Column, ds: Draws) -> Column:
    changed = lambda ws: F.when(F.size(ws) == 0, t).otherwise(_random_word(
        ws, ds("dy_word"), lambda j, w: F.array_join(_set_word(ws, j, dyslexic_word_error(w, ds)), " ")))
    return F.when(ds("dy_ms") < BOUNDARY_SHARE, merge_split_error(t, ds)).otherwise(let(split_words(t), changed))


def dyslexic_chunk(text: Column, k: Column, d: Draws) -> Column:
    """k dyslexic steps: with p .12 a merge/split error on the chunk, else one
    weighted error on a random word.  Chunks under 2 characters after
    stripping and k = 0 stay unchanged."""
    folded = F.aggregate(F.sequence(F.lit(1), k), text, lambda t, s: _dyslexic_step(t, d.extend(s)))
    return F.when(_too_short(text, k, 2), text).otherwise(folded)


def dyslexic_kinds(text: Column, k: Column, d: Draws) -> Column:
    """Kinds of the errors that :func:`dyslexic_chunk` draws for a text:
    'boundary', a word error's kind, or 'none' where the drawn word has no
    Sinhala character."""
    def step(now, s):
        ds = d.extend(s)
        word = let(split_words(now["text"]), lambda ws: _random_word(ws, ds("dy_word"), lambda j, w: w))
        kind = F.when(ds("dy_ms") < BOUNDARY_SHARE, "boundary").when(~contains_sinhala(word), "none")
        bounds = _weight_bounds()
        for name, bound in bounds[:-1]:
            kind = kind.when(ds("dw_kind") <= bound, name)
        kinds = F.concat(now["kinds"], F.array(kind.otherwise(bounds[-1][0])))
        return F.struct(_dyslexic_step(now["text"], ds).alias("text"), kinds.alias("kinds"))

    none = F.array().cast("array<string>")
    start = F.struct(text.alias("text"), none.alias("kinds"))
    return F.when(_too_short(text, k, 2), none).otherwise(F.aggregate(F.sequence(F.lit(1), k), start, step)["kinds"])


def error_count(u: Column, u2: Column) -> Column:
    """Drawn error count: 0 (p .10), 1 (.25), 2 (.35), 3 (.20), else 4 or 5."""
    return (F.when(u < 0.10, F.lit(0)).when(u < 0.35, F.lit(1)).when(u < 0.70, F.lit(2))
            .when(u < 0.90, F.lit(3)).otherwise(F.lit(4) + _idx(u2, 2))).cast("int")


def finetune_noise(text: Column, d: Draws, error_rate: float = 0.3) -> Column:
    """With probability ``error_rate`` one random word gets one of eight kinds."""
    def changed(ws: Column) -> Column:
        new_w = lambda w: let(_idx(d("fn_kind"), len(T.FT_ERROR_KINDS)), lambda kind: finetune_word_error(w, kind, d))
        return F.when(F.size(ws) > 0, _random_word(
            ws, d("fn_word"), lambda j, w: F.array_join(_set_word(ws, j, new_w(w)), " "))).otherwise(text)

    return F.when(d("fn_apply") < error_rate, let(split_words(text), changed)).otherwise(text)
