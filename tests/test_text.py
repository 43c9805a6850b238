"""Text scalars on hand-written edge rows."""
import unicodedata

from pyspark.sql import functions as F

from pairforge.functions import text as X


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_strip_uses_python_whitespace(spark):
    # U+3000, U+00A0 and U+001C are whitespace; U+200B is not
    assert one(spark, X.strip_ws, "　  ab \x1c\t") == "ab"
    assert one(spark, X.strip_ws, "​ab​") == "​ab​"


def test_remove_punctuation_deletes_not_blanks(spark):
    assert one(spark, X.remove_punctuation, "a-b, (c)!  d_e") == "ab c d_e"
    assert one(spark, X.remove_punctuation_ext, "මම ගියා। ") == "මම ගියා"
    assert one(spark, X.remove_punctuation_ext, None) == ""


def test_english_word_boundaries(spark):
    # a vowel sign (ැ) or virama (්) is not a letter, so it does not block a word
    cases = {"abc": True, "a": False, "කabc": False, "abc1": False, "abc_d": False, "éab": False,
             "ab්": True, "x ab": True, "ගැabc": True, "ගabc": False,
             "ab-cd": True}
    for text, expected in cases.items():
        assert one(spark, X.contains_english_word, text) is expected, text


def test_split_words_matches_python(spark):
    text = " a　b\x1c c​d  "
    assert one(spark, X.split_words, text) == text.split()


def test_normalize_matches_python_reference(spark):
    samples = ["Café Déjà-vu!", "මේ COMPUTER එක", "ෝ x", "KK 12", None, "  ‍​  "]

    def py(x):
        import re
        x = unicodedata.normalize("NFC", x or "").lower()
        x = re.sub(r"[^඀-෿‍a-z0-9\s]", " ", x)
        return re.sub(r"\s+", " ", x).strip()

    for s in samples:
        assert one(spark, X.normalize_code_mixed, s) == py(s), s


def test_chars_of_empty_is_empty(spark):
    assert one(spark, X.chars, "") == []
    assert one(spark, X.chars, "සිංහල") == ["ස", "ි", "ං", "හ", "ල"]


def test_preview(spark):
    assert one(spark, lambda c: X.preview(c, 3), "abcd") == "abc..."
    assert one(spark, lambda c: X.preview(c, 3), "abc") == "abc"
