"""Laws of the seeded noise operators on made-up words and chunks."""
import collections

from pyspark.sql import functions as F

from pairforge.functions import noise as N
from pairforge.functions.draws import Draws
from pairforge.functions.text import contains_sinhala, split_words
from pairforge.plans.generate import noisy_pairs

# made-up Sinhala / Latin words and chunks for the tests
WORDS = ["සිංහල", "මම", "ක", "පාසලට", "ගියා", "computer", "ab", "ෙ", "ළු", "සෘජු", "ඍජු", "අා", "ඒක"]
CHUNKS = ["මම ඊයේ පාසැල් ගියා", "මේ computer එක ගැන", "ab", "a b", "කකකක", "x", "මම  පාසලට\tයනවා"]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def words(spark, n=40):
    rows = [(i, w) for i in range(n) for w in WORDS]
    return spark.createDataFrame(rows, "k int, w string")


def test_spelling_laws_and_determinism(spark):
    df = words(spark)
    d = Draws(7, F.col("k"), F.col("w"))
    out = df.select("w", N.spelling_error(F.col("w"), d).alias("n"))
    a = sorted(map(tuple, out.collect()))
    b = sorted(map(tuple, df.repartition(7).select("w", N.spelling_error(F.col("w"), d).alias("n")).collect()))
    assert a == b
    for w, n in a:
        assert lev(w, n) <= 2 and abs(len(w) - len(n)) <= 1


def test_phonetic_and_diacritic_never_empty(spark):
    df = words(spark)
    d = Draws(3, F.col("k"))
    rows = df.select("w", N.phonetic_error(F.col("w"), d).alias("p"), N.diacritic_error(F.col("w"), d).alias("q"),
                     N.dyslexic_word_error(F.col("w"), d).alias("y")).collect()
    for r in rows:
        assert r["p"] != "" and r["q"] != ""
        if r["w"] in ("computer", "ab"):
            assert r["p"] == r["w"] and r["q"] == r["w"] and r["y"] == r["w"]


def test_dyslexic_chunk_laws(spark):
    rows = [(i, c, k) for i in range(30) for c in CHUNKS for k in range(0, 6)]
    df = spark.createDataFrame(rows, "i int, c string, k int")
    out = df.select("c", "k", N.dyslexic_chunk(F.col("c"), F.col("k"), Draws(1, F.col("i"), F.col("c"))).alias("n"),
                    contains_sinhala(F.col("c")).alias("si")).collect()
    for r in out:
        if r["k"] == 0 or len(r["c"].strip()) < 2:
            assert r["n"] == r["c"]
        if not r["si"]:
            assert r["n"].replace(" ", "") == "".join(r["c"].split())


def test_merge_split_keeps_letters(spark):
    rows = [(i, c) for i in range(50) for c in CHUNKS]
    df = spark.createDataFrame(rows, "i int, c string")
    out = df.select("c", N.merge_split_error(F.col("c"), Draws(5, F.col("i"))).alias("n")).collect()
    for r in out:
        assert "".join(r["n"].split()) == "".join(r["c"].split())
        assert abs(len(r["n"].split()) - len(r["c"].split())) <= 1


def test_grammar_laws(spark):
    rows = [(i, c) for i in range(60) for c in CHUNKS]
    df = spark.createDataFrame(rows, "i int, c string")
    out = df.select("c", F.array_join(N.grammar_error(F.split(F.col("c"), " +"), Draws(9, F.col("i"))), " ")
                    .alias("n")).collect()
    for r in out:
        a, b = r["c"].split(), r["n"].split()
        assert abs(len(a) - len(b)) <= 1
        if len(a) < 2:
            assert a == b


def test_noisy_sentence_zero_errors_is_identity(spark):
    rows = [(i, c) for i in range(20) for c in CHUNKS]
    df = spark.createDataFrame(rows, "i int, c string")
    out = df.select("c", N.noisy_sentence(F.col("c"), F.lit(0), Draws(2, F.col("i"))).alias("n")).collect()
    assert all(r["c"] == r["n"] for r in out)


def test_error_count_law(spark):
    df = spark.range(20000).select(N.error_count(Draws(42, F.col("id"))("a"), Draws(42, F.col("id"))("b")).alias("k"))
    counts = collections.Counter(r["k"] for r in df.collect())
    n = 20000
    for k, p in [(0, .10), (1, .25), (2, .35), (3, .20)]:
        assert abs(counts[k] / n - p) < 4 * (p * (1 - p) / n) ** 0.5
    assert abs((counts[4] + counts[5]) / n - .10) < 0.01 and set(counts) <= {0, 1, 2, 3, 4, 5}


def test_finetune_noise_changes_at_most_one_word(spark):
    rows = [(i, c) for i in range(80) for c in CHUNKS]
    df = spark.createDataFrame(rows, "i int, c string")
    out = df.select("c", N.finetune_noise(F.col("c"), Draws(4, F.col("i"))).alias("n")).collect()
    changed = 0
    for r in out:
        a, b = r["c"].split(), r["n"].split()
        assert len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
        changed += r["c"] != r["n"]
    assert 0 < changed < len(out)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_grammar_errors_split_a_sentence_once(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    df = spark.createDataFrame([(1, "a b c")], "i int, c string")
    assert plan(df.select(N.grammar_error(split_words("c"), Draws(1, F.col("i"))).alias("n"))).count("split(") == 1


def test_phonetic_errors_take_a_word_apart_once(spark):
    df = spark.createDataFrame([(1, "ab")], "i int, w string")  # and once more for the vowel signs
    assert plan(df.select(N.phonetic_error(F.col("w"), Draws(1, F.col("i"))).alias("n"))).count("split(") == 2


def test_noise_of_pairs_is_worked_out_once(spark):
    df = spark.createDataFrame([(1, 0, 0, "a b c")], "file_id long, sent_pos int, chunk_pos int, chunk string")
    assert plan(noisy_pairs(df)).count("ns_kind") == 1
