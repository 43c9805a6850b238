"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words from its weight.  Within a source, longer
documents are expected in the mix more often than short ones, up to a limit of
copies.  The whole part of that expectation are copies that a document is
certain to get; the rest is its chance to be in a sample of fixed size.  For
the sample, documents are ranked by their random odds divided by their
inclusion odds, and taken in that order until the target is reached.  The
random odds come from a hash of the document, so every run draws the same
sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairforge.llm import cluster

WEIGHTS = (5, 2, 1)
VOLUME = 1.5      # words of the mix per word of the input
MOST_COPIES = 2   # no source and no document is taken more often
PULL = 0.25       # a document 16 times as long is expected 16 ** PULL times as often
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _draw(docs_id: str, docs_text: str, seed: int) -> Column:
    """A uniform number inside (0, 1), fixed by document and seed."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(docs_id), F.xxhash64(docs_text)), F.lit(1 << 52))
    return (h + 0.5) / float(1 << 52)


def _filled(parts: DataFrame, total: Column, by: Column, order: list[Column], name: str) -> DataFrame:
    """Share `total` among the parts of each group by weight, none above its limit.

    What a full part leaves goes to the others by weight.  Full parts are those
    with the smallest limits per weight, so one running total finds them.
    """
    every = Window.partitionBy(by)
    before = every.orderBy(F.col("limit") / F.nullif("weight", F.lit(0.0)), *order).rowsBetween(Window.unboundedPreceding, -1)
    used = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (total - used("limit")) / F.nullif(F.sum("weight").over(every) - used("weight"), F.lit(0.0))
    return (parts.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(every))
            .withColumn(name, F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))).drop("level"))


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Targets of sources (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    volume x all words by weight; no target passes most_copies x its source.
    """
    by_name = F.col("source").asc_nulls_last()
    nth = F.row_number().over(Window.orderBy(by_name)) - 1
    limits = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (nth % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * float(most_copies)))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * float(volume)
    return _filled(limits, total, F.lit(0), [by_name], "target").select("source", "source_size", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", slices: int = SLICES) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns every row of docs as the struct column `row`, with size (words),
    source_size, target, expected (copies that its length calls for) and copies
    (0 to 2).  A null text has no words; null is a source of its own; rows equal
    in id and text share their fate; an empty table gives an empty table.
    """
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{source_col}").alias("source"), F.col(f"row.{id_col}").alias("id"),
        F.col(f"row.{text_col}").alias("text"))
    rows = rows.select("row", "source", "id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       _draw("id", "text", seed).alias("draw"))
    # documents of a class are expected equally often; a class is never null, or joins would count the words twice to check it
    length = F.coalesce(F.floor(F.log2(F.col("size") + 1)).cast("int"), F.lit(0))
    drawn = cluster.stored(rows.select("source", "size", "draw", length.alias("length")))
    classes = cluster.stored(drawn.groupBy("source", "length").agg(F.sum("size").alias("words")))
    sources = cluster.stored(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, volume))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))

    # copies expected of each class, and the chance left after whole ones
    limits = (classes.alias("s").join(sources.alias("t"), same)
              .select("s.source", "length", "words", "source_size", "target", (F.col("words") * float(MOST_COPIES)).alias("limit"),
                      (F.col("words") * F.pow(F.lit(2.0), F.col("length") * PULL)).alias("weight")))
    expected = F.coalesce(F.col("share") / F.nullif("words", F.lit(0)), F.lit(0.0))
    # the hair keeps a class at its limit from losing its last copy to rounding
    plan = (_filled(limits, F.col("target"), F.col("source"), [F.col("length")], "share")
            .withColumn("expected", expected).withColumn("whole", F.floor(F.col("expected") + 1e-9))
            .withColumn("chance", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole"))))
    left = F.col("target") - F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    plan = cluster.stored(plan.select("source", "source_size", "target", left.alias("sampled"),
                                      F.struct("length", "expected", "whole", "chance").alias("class")))
    of_class = same & (F.col("s.length") == F.col("t.class.length"))

    # random odds by inclusion odds, as a number from 0 to 1
    odds = F.col("s.draw") / (1 - F.col("s.draw")) * (1 - F.col("t.class.chance")) / F.nullif("t.class.chance", F.lit(0.0))
    ranked = (drawn.alias("s").join(plan.alias("t"), of_class).select("s.source", "size", "sampled", (odds / (1 + odds)).alias("score"))
              .where("score is not null").withColumn("slice", F.floor(F.col("score") * slices)))

    # the slice in which the sample of each source ends, and its last document
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = cluster.stored(ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("sampled").alias("sampled"))
                          .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
                          .where("before < sampled and before + words >= sampled"))
    upto = Window.partitionBy("s.source").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (ranked.alias("s").join(last.alias("t"), same & (F.col("s.slice") == F.col("t.slice")))
            .withColumn("taken", F.col("before") + F.sum("s.size").over(upto) - F.col("s.size") / 2)
            .where("taken <= t.sampled").groupBy("s.source").agg(F.max("score").alias("end")))
    ends = (last.alias("s").join(ends.alias("t"), same, "left")
            .select("s.source", F.coalesce("t.end", F.col("s.slice") / slices).alias("end")))
    # a source whose sample never ends takes all that have a chance
    ends = cluster.stored(plan.select("source", "sampled").distinct().alias("s").join(ends.alias("t"), same, "left").select(
        "s.source", F.coalesce("end", F.when(F.col("sampled") > 0.5, 1.0).otherwise(-1.0)).alias("end")))
    plan = cluster.stored(plan.alias("s").join(ends.alias("t"), same).select(F.struct("s.*", "end").alias("plan")))
    rows = rows.withColumn("length", length)
    score = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("plan.class.chance")) / F.nullif("plan.class.chance", F.lit(0.0))
    sampled = F.coalesce(score / (1 + score) <= F.col("plan.end"), F.lit(False))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source")) & (F.col("length") == F.col("plan.class.length")))
            .select("row", "size", "plan.source_size", "plan.target", "plan.class.expected",
                    (F.col("plan.class.whole") + sampled.cast("long")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of docs, each as often as it is taken."""
    mixed = mix(docs, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the default mix takes."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
