"""Table helpers: spreading small single-split inputs over all cores."""
from pairforge.sources import tables as tb


def test_spread_repartitions_only_small_plans(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread = tb.spread(one, "id")
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(100).repartition(cores + 1)
    assert tb.spread(many, "id") is many


def test_text_files_are_read_in_as_many_tasks_as_shuffle_partitions(spark, tmp_path):
    rows = [(i % 40, "some text") for i in range(50)]  # ten files came twice
    spark.createDataFrame(rows, "file_id long, body string").write.parquet(f"{tmp_path}/raw_texts.parquet")
    texts = tb.raw_texts_once(spark, str(tmp_path)).select("file_id", "body")
    assert texts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r["file_id"] for r in texts.collect()) == list(range(40))
