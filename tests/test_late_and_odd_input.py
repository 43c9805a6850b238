"""Late files, odd cells and long sides; made-up rows where no table has them."""
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pairforge.plans import corpus, generate, texts
from pairforge.sources import files
from pairforge.sources import tables as tb
from pairforge.sources.annotated import error_type_of
from pairforge.streaming import arrivals, upsert


def rounded(rows):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}


def test_scores_count_files_that_land_newest_first(spark, sf001, tmp_path):
    outputs = tb.read_table(spark, sf001, "model_outputs").withColumn("part", F.ntile(3).over(
        Window.orderBy(F.desc("scored_at"))))
    landing, metrics, checkpoint = (str(tmp_path / x) for x in ("landing", "metrics", "checkpoint"))
    for part in (1, 2, 3, 1):  # the newest slice is sent again at the end
        outputs.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{landing}/model_outputs-{part}")
        got = arrivals.run_score_outputs(spark, landing, metrics, checkpoint, files_per_batch=1)
    want = arrivals.daily_metrics(arrivals.scored_rows(outputs)).select(got.columns)
    assert rounded(got.collect()) == rounded(want.collect())


def test_encoding_keeps_the_32nd_word(spark, tmp_path):
    sides = {n: " ".join(f"w{i}" for i in range(n)) for n in (1, 31, 32, 33)}
    schema = "row_id long, source_id long, file_name string, line_no long, noisy_sentence string, correct_sentence string, " \
             "dyslexic_sentence string, clean_sentence string, dyslexic_chunk string, clean_chunk string, input string, output string, loaded_at timestamp_ntz"
    rows = [(n, 1, "f", n, s, s, *[None] * 7) for n, s in sides.items()]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "pair_records.parquet"))
    words = sorted({w for s in sides.values() for w in s.split()}, key=lambda w: (-sum(w in s.split() for s in sides.values()), w))
    number = {w: i + 4 for i, w in enumerate(words)}
    for r in corpus.encode_fixed_length(spark, str(tmp_path)).collect():
        ids = ([number[w] for w in sides[r["row_id"]].split()] + [2])[:32]
        assert r["input_ids"] == ids + [0] * (32 - len(ids))
        assert r["labels"] == ids + [-100] * (32 - len(ids))


def test_csv_keeps_every_cell(spark, tmp_path):
    cells = ["", None, "a,b", 'say "x"', '"', "line\nbreak", "cr\r\nlf", "back\\slash", "\\", " padded ", "\\n"]
    table = spark.createDataFrame([(i, c, "end") for i, c in enumerate(cells)], "n int, cell string, last string")
    path = files.write_csv(table, str(tmp_path / "csv"))
    assert [r["cell"] for r in files.read_csv(spark, path, table.schema).orderBy("n").collect()] == cells


def test_dataset_holds_pairs_of_every_file(spark, sf001):
    out = generate.build_dataset(spark, sf001, write=False)
    pairs = {(r["dyslexic_sentence"], r["clean_sentence"]) for r in out.collect()}
    assert len(pairs) == out.count()
    records = tb.pair_records(spark, sf001)
    found = {r["file_name"] for r in corpus.extract_all_files(records).join(records, "row_id").select("file_name", "noisy", "clean").collect()
             if (r["noisy"], r["clean"]) in pairs}
    assert found == {r["file_name"] for r in records.select("file_name").distinct().collect()}


def test_unreadable_target_stops_the_merge(spark, sf001, tmp_path):
    target = tmp_path / "target"
    target.mkdir()
    (target / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        upsert.merge_versions(spark, str(target), tb.annotated_records(spark, sf001), str(tmp_path / "staging"))
    assert [p.name for p in target.iterdir()] == ["part-0.parquet"]


def test_small_laws(spark, sf001):
    counts = [r["n_words"] for r in texts.word_count_distribution(spark, sf001).collect()]
    assert counts == sorted(counts)


def test_error_labels_of_odd_json(spark):
    wanted = {  # made-up analysis texts
        '[{"error_type":"x"}]': "x", '[{"error_type":"x"}]\n': "x", ' [{"type":"t"}, "more"]': "t", '[{"error_type":0,"error":[],"type":"t"}]': "t",
        '[{"error":{"a":1}}]': '{"a":1}', '[{"error_type":"a","error_type":"b"}]': "b", '[{"other":{"z":1,"z":2},"error":"e"}]': "e",
        '[{"error_type":"x"}] junk': "unknown", '[{"error_type":"x"}] junk]': "unknown", '[{"error_type":"x"}] } junk': "unknown",
        '[{"error_type":"x"}] ] junk': "unknown", '[{"error_type":"x"}], 1': "unknown", '[{"error_type":"a","error_type":"b"}] } junk': "unknown",
        '{"error_type":"x"}': "unknown", '["a"]': "unknown", "[]": "unknown", "": "unknown", '[{"error_type":"x"': "unknown", None: "unknown",
        '[[{"error_type":"x"}]]': "unknown", '[1,{"type":"t"}]': "unknown", "null": "unknown"}
    table = spark.createDataFrame([(t,) for t in wanted], "a string")
    assert {r["a"]: r["t"] for r in table.select("a", error_type_of("a").alias("t")).collect()} == wanted
