"""Metric expressions against brute-force Python on small rows, odd rows included."""
import collections
import math

from pyspark.sql import functions as F

from pairforge.functions import metrics as M

# made-up reference / hypothesis pairs for the test
PAIRS = [
    ("a b c d", "a x c d"),
    ("මම පාසලට යනවා", "මම පාසැලට යනවා"),
    ("", ""),
    ("", "extra words"),
    ("one two", ""),
    ("the the the", "the the"),
    ("a b a b a b", "b a b a"),
    ("x", "x y z w v"),
]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def frame(spark):
    return spark.createDataFrame(PAIRS, "r string, h string")


def test_cer_wer_match_brute_force(spark):
    rows = frame(spark).select("r", "h", M.cer("r", "h").alias("c"), M.wer("r", "h").alias("w")).collect()
    for row in rows:
        r, h = row["r"], row["h"]
        c = (0.0 if h == "" else 1.0) if r == "" else lev(r, h) / len(r)
        w = (0.0 if not h.split() else 1.0) if not r.split() else lev(r.split(), h.split()) / len(r.split())
        assert math.isclose(row["c"], c) and math.isclose(row["w"], w), (r, h)


def test_near_texts_are_compared_with_a_limit(spark):
    """Both sides of the limit, in letters of one and of three bytes."""
    text = "කොළඹ colombo නගරය city " * 3
    changed = [text[:5 * k] + "".join("x" + c for c in text[5 * k:5 * k + k]) + text[5 * k + k:] for k in range(13)]
    df = spark.createDataFrame([(text, c) for c in [*changed, text[:-9], text[8:], "", None]], "r string, h string").select(
        "r", "h", M.char_edit_distance(F.col("r"), F.col("h")).alias("d"), M.cer("r", "h").alias("cer"))
    assert f"Some({M.NEAR})" in df._jdf.queryExecution().analyzed().toString()
    for r, h, d, cer in df.collect():
        assert (d, cer) == ((None, None) if h is None else (lev(r, h), lev(r, h) / len(r)))


def test_clipped_matches_and_rouge(spark):
    df = frame(spark).select("r", "h", M.space_words("r").alias("rw"), M.space_words("h").alias("hw"))
    rows = df.select("r", "h", M.bleu_counts(F.col("hw"), F.col("rw")).alias("b"),
                     M.rouge1_f1(F.col("hw"), F.col("rw")).alias("r1"),
                     M.lcs_length(F.col("hw"), F.col("rw")).alias("lcs")).collect()
    for row in rows:
        hw, rw = row["h"].split(), row["r"].split()
        for n in range(1, 5):
            hg = collections.Counter(tuple(hw[i:i + n]) for i in range(len(hw) - n + 1))
            rg = collections.Counter(tuple(rw[i:i + n]) for i in range(len(rw) - n + 1))
            assert row["b"][f"m{n}"] == sum((hg & rg).values())
            assert row["b"][f"t{n}"] == max(len(hw) - n + 1, 0)
        dp = [[0] * (len(rw) + 1) for _ in range(len(hw) + 1)]
        for i in range(1, len(hw) + 1):
            for j in range(1, len(rw) + 1):
                dp[i][j] = dp[i - 1][j - 1] + 1 if hw[i - 1] == rw[j - 1] else max(dp[i - 1][j], dp[i][j - 1])
        assert row["lcs"] == dp[-1][-1]


def test_bleu_score_smoothing_by_hand(spark):
    # hyp 'a b c', ref 'a b d e': m = 2,1,0,0; t = 3,2,1,0 -> 0 because order 4 is empty
    df = spark.createDataFrame([(3, 4, 2, 1, 0, 0, 3, 2, 1, 0), (4, 4, 3, 1, 0, 0, 4, 3, 2, 1)],
                               "hyp_len long, ref_len long, m1 long, m2 long, m3 long, m4 long, "
                               "t1 long, t2 long, t3 long, t4 long")
    got = [r[0] for r in df.select(M.bleu_score()).collect()]
    assert got[0] == 0.0
    expected = 100 * math.exp((math.log(3 / 4) + math.log(1 / 3) + math.log(1 / (2 * 2)) + math.log(1 / (4 * 1))) / 4)
    assert math.isclose(got[1], expected)


def test_char_position_accuracy(spark):
    df = spark.createDataFrame([("abcd", "abxd"), ("", ""), ("ab", "abcd")], "h string, r string")
    got = [r[0] for r in df.select(M.char_position_accuracy("h", "r")).collect()]
    assert got == [0.75, 0.0, 0.5]


def test_13a_tokens(spark):
    df = spark.createDataFrame([("Hello, world! 3.5 co-op 1-2",)], "t string")
    got = df.select(M.tokenize_13a(F.col("t"))).first()[0]
    assert got == ["Hello", ",", "world", "!", "3.5", "co-op", "1", "-", "2"]


def test_bleu_counts_of_missing_words(spark):
    df = spark.createDataFrame([(None, ["a"]), (["a"], None), ([], ["a"]), (["a", "b", "a"], ["a", "b", "a"])], "h array<string>, r array<string>")
    counts = [tuple(r["b"]) for r in df.select(M.bleu_counts(F.col("h"), F.col("r")).alias("b")).collect()]
    assert counts == [(None, 1, *[0] * 8), (1, None, 0, 0, 0, 0, 1, 0, 0, 0), (0, 1, *[0] * 8), (3, 3, 3, 2, 1, 0, 3, 2, 1, 0)]


def test_bleu_takes_each_text_apart_once(spark):
    df = spark.createDataFrame([("a b", "a c")], "h string, r string")
    counts = M.bleu_counts(F.split(F.upper("h"), " "), F.split(F.upper("r"), " "))
    assert df.select(counts.alias("b"))._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 2
