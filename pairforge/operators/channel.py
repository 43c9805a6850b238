"""A spelling corrector that weighs letter errors against word context.

Learned from (noisy, clean) sentences: how often each letter is replaced,
dropped, added or swapped, how often words run together, which clean words
occur, and which follow each other.  A noisy word may stand for itself, for a
word it was corrected to before, for a known word within two edits, or for two
known words.  Of all sentences these options give, the most probable is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairforge.functions.text import chars, split_words, word_change
from pairforge.operators.spelling import neighbours

OPTIONS = 8      # most probable readings of a word that are weighed in context
DISCOUNT = 0.75  # taken from the count of two neighbours for those never seen
_PARTS = r"^([^\p{L}\p{M}\p{N}]*)(.*?)([^\p{L}\p{M}\p{N}]*)$"  # marks, word, marks


class Corrector(NamedTuple):
    """What was learned; each table is small next to the text it came from."""

    words: DataFrame      # word, count, followers (different words after it)
    followers: DataFrame  # word, next, count
    errors: DataFrame     # kind, clean_part, noisy_part, cost
    seen: DataFrame       # noisy, clean, cost
    costs: DataFrame      # one row of costs that hold for all words


def _core(word: Column) -> Column:
    return F.regexp_extract(word, _PARTS, 2)


def learn(pairs: DataFrame, stored=lambda df, name: df) -> Corrector:
    """Learn from rows (noisy, clean).

    `stored(table, name)` may save a table and return it as read from there.
    """
    rows = pairs.select(split_words("noisy").alias("noisy"), split_words("clean").alias("clean"))
    cores = F.filter(F.transform("clean", _core), lambda w: w != "")
    clean = rows.select(cores.alias("words"))
    two = lambda i: F.struct(F.get("words", i).alias("word"), F.get("words", i + 1).alias("next"))
    followers = stored(clean.where(F.size("words") > 1).select(F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - 2), two)).alias("two"))
                       .select("two.*").groupBy("word", "next").agg(F.count("*").alias("count")), "followers")
    words = stored(clean.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("count"))
                   .join(followers.groupBy("word").agg(F.count("*").alias("followers")), "word", "left").fillna(0), "words")

    both = (rows.where(F.size("noisy") == F.size("clean")).select(F.explode(F.arrays_zip("noisy", "clean")).alias("w"))
            .select(_core(F.col("w.noisy")).alias("noisy"), _core(F.col("w.clean")).alias("clean"))
            .where("noisy <> '' and clean <> ''").groupBy("noisy", "clean").agg(F.count("*").alias("count")))
    both = stored(both.select("*", word_change(F.col("noisy"), F.col("clean")).alias("change")), "word_pairs")
    letters = words.select(F.explode(chars("word")).alias("letter"), "count").groupBy("letter").agg(F.sum("count").alias("n"))
    share = F.sum("n").over(Window.partitionBy(F.lit(0)))  # one row for each letter
    sizes = letters.select("n", (F.col("n") / share).alias("p")).agg(F.sum("n").alias("letters"), (-F.sum(F.col("p") * F.log("p"))).alias("letter_cost"))
    counts = words.agg(F.sum("count").alias("total"), F.count_if(F.col("count") == 1).alias("once"))
    pair_counts = both.agg(F.sum("count").alias("pairs"), F.coalesce(F.sum(F.when(F.col("change.kind") == "same", F.col("count"))), F.lit(0)).alias("same"),
                           F.coalesce(F.sum(F.when(~F.col("change.kind").isin("same", "other"), F.col("count"))), F.lit(0)).alias("single"))
    gaps = F.size("clean") - F.size("noisy")
    joined = rows.agg(F.coalesce(F.sum(F.greatest(gaps, F.lit(0))), F.lit(0)).alias("joined"))
    cost = lambda part, whole: -F.log((part + 0.5) / (whole + 1.0))
    costs = stored(counts.crossJoin(sizes).crossJoin(pair_counts).crossJoin(joined).select(  # one row each
        "total", "letter_cost", "letters", cost(F.col("once"), F.col("total")).alias("new_word"), cost(F.col("same"), F.col("pairs")).alias("same"),
        cost(F.col("joined"), F.col("total")).alias("joined"), (cost(F.col("single"), F.col("letters")) + F.col("letter_cost")).alias("edit")), "costs")

    kinds = (both.where(~F.col("change.kind").isin("same", "other")).groupBy("change.kind", "change.clean_part", "change.noisy_part")
             .agg(F.sum("count").alias("count")))
    places = F.coalesce("n", "letters")
    errors = stored(kinds.join(letters, F.left("clean_part", F.lit(1)) == F.col("letter"), "left").crossJoin(F.broadcast(costs))
                    .select("kind", "clean_part", "noisy_part", F.least(cost(F.col("count"), places), F.col("edit")).alias("cost")), "letter_errors")
    seen = stored(both.where("noisy <> clean").join(words.select(F.col("word").alias("clean"), F.col("count").alias("of")), "clean")
                  .select("noisy", "clean", cost(F.col("count"), F.col("of")).alias("cost")), "seen_corrections")
    return Corrector(words, followers, errors, seen, costs)


def readings(words: DataFrame, known: Corrector, most: int = OPTIONS) -> DataFrame:
    """What each different word may stand for: word, options (array of text,
    first and last word, cost of the errors, cost of all words but the first)."""
    costs = F.broadcast(known.costs)
    vocabulary = known.words.select(F.col("word").alias("clean"), "count")
    new = words.join(vocabulary, F.col("word") == F.col("clean"), "left_anti")
    near = (neighbours(new, vocabulary.select("clean"), "word", "clean")
            .withColumn("change", word_change(F.col("word"), F.col("clean")))
            .join(known.errors.alias("e"), (F.col("change.kind") == F.col("e.kind")) & (F.col("change.clean_part") == F.col("e.clean_part"))
                  & (F.col("change.noisy_part") == F.col("e.noisy_part")), "left").crossJoin(costs)
            .select("word", "clean", F.when(F.col("change.kind") == "other", F.col("edit") * F.col("distance"))
                    .otherwise(F.coalesce("cost", "edit")).alias("errors")))
    before = known.seen.select(F.col("noisy").alias("word"), "clean", F.col("cost").alias("errors")).join(words, "word", "left_semi")
    one = near.unionByName(before).groupBy("word", "clean").agg(F.min("errors").alias("errors")).join(vocabulary, "clean").crossJoin(costs)
    one = one.select("word", F.col("clean").alias("text"), F.col("clean").alias("first"), F.col("clean").alias("last"), "errors",
                     F.lit(0.0).alias("more"), (-F.log(F.col("count") / F.col("total"))).alias("alone"))
    cut = lambda i: F.struct(F.left("word", i).alias("a"), F.substring("word", i + 1, F.length("word")).alias("b"))
    halves = new.where(F.length("word") > 1).select("word", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), cut)).alias("cut"))
    count_of = lambda name: vocabulary.select(F.col("clean").alias(name), F.col("count").alias(f"n_{name}"))
    two = (halves.select("word", "cut.*").join(count_of("a"), "a").join(count_of("b"), "b").crossJoin(costs)
           .select("word", F.concat_ws(" ", "a", "b").alias("text"), F.col("a").alias("first"), F.col("b").alias("last"),
                   F.col("joined").alias("errors"), (-F.log(F.col("n_b") / F.col("total"))).alias("more"), (-F.log(F.col("n_a") / F.col("total"))).alias("alone")))
    itself = (words.join(vocabulary, F.col("word") == F.col("clean"), "left").crossJoin(costs)
              .select("word", F.col("word").alias("text"), F.col("word").alias("first"), F.col("word").alias("last"), F.col("same").alias("errors"), F.lit(0.0).alias("more"),
                      F.coalesce(-F.log(F.col("count") / F.col("total")), F.col("new_word") + F.col("letter_cost") * (F.length("word") + 1)).alias("alone")))
    best = Window.partitionBy("word").orderBy(F.col("errors") + F.col("more") + F.col("alone"), "text")
    every = itself.unionByName(one).unionByName(two).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= most)
    return every.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("nth", "text", "first", "last", "errors", "more", "alone"))).alias("options"))


def _cheapest(slots: list[dict], after: dict) -> list[str]:
    """The sentence of least cost: one option for each word in order."""
    best = [(0.0, None, None)]  # cost, option, place of the one before
    trail = []
    for slot in slots:
        now = []
        for option in slot["options"]:
            own = option["errors"] + option["more"]
            ways = []
            for i, (cost, last, _) in enumerate(best):
                count, of, different = after.get((last, option["first"]), (0, 0, 0)) if last else (0, 0, 0)
                alone = option["alone"]
                if of:
                    alone = -math.log((count - DISCOUNT + DISCOUNT * different * math.exp(-alone)) / of)
                ways.append((cost + own + min(alone, option["alone"]), i))
            cost, i = min(ways)
            now.append((cost, option["last"], i))
        trail.append(now)
        best = now
    out, at = [], min(range(len(best)), key=lambda i: (best[i][0], i))
    for slot, states in zip(reversed(slots), reversed(trail)):
        out.append(slot["lead"] + slot["options"][at]["text"] + slot["tail"])
        at = states[at][2]
    return out[::-1]


def correct(texts: DataFrame, known: Corrector, key: str, text: str, most: int = OPTIONS) -> DataFrame:
    """(key, prediction) for each row: the most probable sentence, its words
    parted by single spaces.  Words without a letter or digit stay."""
    placed = (texts.select(key, F.posexplode(split_words(text)).alias("pos", "raw"))
              .select(key, "pos", *(F.regexp_extract("raw", _PARTS, i + 1).alias(n) for i, n in enumerate(("lead", "word", "tail")))))
    options = readings(placed.select("word").where("word <> ''").distinct(), known, most)
    plain = F.array(F.struct(F.lit(1).alias("nth"), F.lit("").alias("text"), F.lit("").alias("first"), F.lit("").alias("last"),
                             *(F.lit(0.0).alias(c) for c in ("errors", "more", "alone"))))
    sentences = (placed.join(options, "word", "left")
                 .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "lead", "tail", F.coalesce("options", plain).alias("options")))).alias("slots")))
    # neighbours that occur in clean text, among all that the options allow
    pair = lambda i: F.transform(F.get("slots", i)["options"], lambda a: F.transform(
        F.get("slots", i + 1)["options"], lambda b: F.struct(a["last"].alias("word"), b["first"].alias("next"))))
    wanted = (sentences.where(F.size("slots") > 1)
              .select(key, F.explode(F.array_distinct(F.flatten(F.flatten(F.transform(F.sequence(F.lit(0), F.size("slots") - 2), pair))))).alias("two")).select(key, "two.*"))
    after = (wanted.join(known.followers, ["word", "next"]).join(known.words.select("word", F.col("count").alias("of"), "followers"), "word")
             .groupBy(key).agg(F.collect_list(F.struct("word", "next", "count", "of", "followers")).alias("after")))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for slots, after in zip(batch["slots"], batch["after"]):
                seen = {(a["word"], a["next"]): (a["count"], a["of"], a["followers"]) for a in (after if after is not None else ())}
                out.append(" ".join(_cheapest(list(slots), seen)))
            yield pd.DataFrame({key: batch[key], "prediction": out})

    chosen = sentences.join(after, key, "left").select(key, "slots", "after").mapInPandas(
        choose, f"{key} {texts.schema[key].dataType.simpleString()}, prediction string")
    return texts.select(key).join(chosen, key, "left").fillna("", ["prediction"])
