"""Words as fixed-length id arrays for model training, and back.

A vocabulary is a table (word, id) with ids from 4 on, the most frequent word
first; ids 0 to 3 mean padding, start, end and unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import split_words
from pairforge.operators.splits import global_rank

PAD, START, END, UNKNOWN = 0, 1, 2, 3
MASKED = -100             # padding in labels, which the loss leaves out
FREQUENT_WORDS = 10_000   # joined by broadcast, so that no common word fills a partition


def vocabulary(pairs: DataFrame, folder: str, noisy: str = "noisy", clean: str = "clean") -> DataFrame:
    """All words of both sides ranked by count (ties by word): (word, id).

    The ranked words are stored in ``folder``."""
    words = pairs.select(F.explode(F.concat(split_words(noisy), split_words(clean))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ranked = global_rank(counts, [F.desc("count"), F.asc("word")], folder)
    return ranked.select("word", (F.col("rank") + UNKNOWN).cast("int").alias("id"))


def look_up(rows: DataFrame, words: DataFrame, known: str, wanted: str) -> DataFrame:
    """Add the ``wanted`` column of a vocabulary (word or id) by the ``known``
    one; null where it has no entry."""
    frequent = F.col("id") <= FREQUENT_WORDS + UNKNOWN
    common = rows.join(F.broadcast(words.where(frequent)), known, "left")
    rare = common.where(F.col(wanted).isNull()).drop(wanted).join(words.where(~frequent), known, "left")
    return common.where(F.col(wanted).isNotNull()).unionByName(rare)


def encode(pairs: DataFrame, words: DataFrame, key: str, length: int, noisy: str = "noisy", clean: str = "clean") -> DataFrame:
    """(key, input_ids, attention_mask, labels) of pairs whose sides have words.

    input_ids: ids of the noisy words, then END, cut to ``length`` and padded
    with PAD; attention_mask is 0 at padding, else 1; labels: the clean side
    alike, padded with MASKED.
    """
    sides = [pairs.select(key, F.lit(side).alias("side"), F.posexplode(F.slice(split_words(text), 1, length)).alias("pos", "word"))
             for side, text in enumerate((noisy, clean))]
    ids = look_up(sides[0].unionByName(sides[1]), words, "word", "id")
    # one shuffle on the key gathers both sides (at most 2 * length entries)
    per_row = ids.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("side", "pos", F.coalesce("id", F.lit(UNKNOWN)).alias("id")))).alias("ids"))

    def encoded(side: int, padding: int) -> Column:
        own = F.transform(F.filter("ids", lambda s: s["side"] == side), lambda s: s["id"])
        cut = F.slice(F.concat(own, F.array(F.lit(END))), 1, length)
        return F.concat(cut, F.array_repeat(F.lit(padding), F.lit(length) - F.size(cut)))

    return per_row.select(key, encoded(0, PAD).alias("input_ids"), encoded(1, MASKED).alias("labels")).select(
        key, "input_ids", F.transform("input_ids", lambda x: F.when(x == PAD, 0).otherwise(1)).alias("attention_mask"), "labels")


def decode(rows: DataFrame, words: DataFrame, key: str, **sides: str) -> DataFrame:
    """Texts of id arrays: (key, one column for each ``name=ids_column``).

    Padding, masked, start, end and unknown ids are left out; the others
    become their words, joined by single spaces.
    """
    marked = [F.transform(F.filter(column, lambda i: i > UNKNOWN), lambda i, pos: F.struct(
        F.lit(side).alias("side"), pos.alias("pos"), i.alias("id"))) for side, column in enumerate(sides.values())]
    ids = rows.select(key, F.explode_outer(F.concat(*marked)).alias("e")).select(key, "e.*")
    per_row = look_up(ids, words, "id", "word").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("side", "pos", "word"))).alias("found"))

    def text(side: int) -> Column:
        return F.array_join(F.transform(F.filter("found", lambda s: s["side"] == side), lambda s: s["word"]), " ")

    return per_row.select(key, *[text(side).alias(name) for side, name in enumerate(sides)])


def argmax(scores) -> Column:
    """Id with the highest score of an array of scores, the smallest on a tie.

    NaN counts as larger than any number; a null score never wins.  Null if
    there is no score."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
