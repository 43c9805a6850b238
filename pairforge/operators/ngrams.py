"""Which words follow each other: counts of three neighbours, smoothed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairforge.functions.text import split_words

START, END = "<s>", "</s>"
DISCOUNT = 0.75


def count_threes(texts: DataFrame, text: str = "text") -> DataFrame:
    """(w1, w2, w3, count) of all neighbours in texts with start and end marks."""
    padded = F.concat(F.array(F.lit(START), F.lit(START)), split_words(text), F.array(F.lit(END)))
    three = lambda i: F.struct(*(F.get("words", i + k).alias(f"w{k + 1}") for k in range(3)))
    return (texts.select(padded.alias("words")).select(F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - 3), three)).alias("three"))
            .select("three.*").groupBy("w1", "w2", "w3").agg(F.count("*").alias("count")))


def probabilities(threes: DataFrame, stored: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Probability of w3 after w1 w2 for every three that occurs.

    A fixed discount is taken from each count and given to the probability
    after w2 alone.  That one, and the one of w3 alone, count in how many
    different contexts a word occurs rather than how often.  `threes` is read
    twice, so store it before.  ``stored`` saves the table of two neighbours,
    which is read four times.
    """
    context = Window.partitionBy("w1", "w2")
    in_context = threes.where("w1 is not null").select("*", F.sum("count").over(context).alias("c"), F.count("*").over(context).alias("k"))
    twos = stored(threes.groupBy("w2", "w3").agg(F.count("*").alias("b")))
    seconds = twos.groupBy("w2").agg(F.sum("b").alias("t"), F.count("*").alias("l"))
    ones = twos.groupBy("w3").agg(F.count("*").alias("before"))
    pairs = F.broadcast(twos.agg(F.count("*").alias("pairs")))  # one row
    lower = (twos.join(seconds, "w2").join(ones, "w3").crossJoin(pairs)
             .select("w2", "w3", ((F.col("b") - DISCOUNT) / F.col("t")
                                  + DISCOUNT * F.col("l") / F.col("t") * F.col("before") / F.col("pairs")).alias("p2")))
    return (in_context.join(lower, ["w2", "w3"])
            .select("w1", "w2", "w3", "count", ((F.col("count") - DISCOUNT) / F.col("c")
                                                + DISCOUNT * F.col("k") / F.col("c") * F.col("p2")).alias("probability")))
