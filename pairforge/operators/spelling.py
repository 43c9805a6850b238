"""Words within two edits of each other, without comparing all pairs.

Two words within two edits turn into the same string when up to two characters
of each are deleted, so an equality join on these deletions finds them.  Long
words have too many deletions.  Cut in three, one third of a long word survives
two edits, moved by two characters at most; for these an equality join on
thirds finds all pairs.  Either way the distance is then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import col_of

EDITS = 2
DELETED_UP_TO = 16  # longest word whose deletions are listed
THIRDS_FROM = DELETED_UP_TO + 1 - EDITS  # shortest word that is cut in thirds
TASK_WORDS = 20_000  # words whose keys one task sorts; a word has up to some 140


def _without_one(words: Column) -> Column:
    """All strings that one deletion leaves of the strings of an array."""
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.when(F.length(w) == 0, F.array(w)).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.left(w, i - 1), F.substring(w, i + 1, F.length(w))))))))


def _deletions(word: Column) -> Column:
    one = _without_one(F.array(word))
    every = F.array_union(F.array(word), F.array_union(one, _without_one(one)))
    return F.when(F.length(word) <= DELETED_UP_TO, F.transform(every, lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<long>"))


def _third(word: Column, length: Column, i: Column, moved: Column) -> Column:
    start = F.floor(length * i / 3)
    size = F.floor(length * (i + 1) / 3) - start
    at = start + moved
    return F.when((at >= 0) & (at + size <= F.length(word)),
                  F.xxhash64(length.cast("int"), i.cast("int"), F.substring(word, (at + 1).cast("int"), size.cast("int"))))


def _thirds(word: Column, slack: int) -> Column:
    """Thirds of a word, as they would lie in words of up to `slack` more or
    fewer characters."""
    around = F.array(*map(F.lit, range(-slack, slack + 1)))
    keys = F.transform(around, lambda d: F.transform(F.array(*map(F.lit, range(3))), lambda i: F.transform(
        around, lambda m: _third(word, F.length(word) + d, i, m))))
    keys = F.array_distinct(F.filter(F.flatten(F.flatten(keys)), lambda k: k.isNotNull()))
    return F.when(F.length(word) >= THIRDS_FROM, keys).otherwise(F.array().cast("array<long>"))


def neighbours(words: DataFrame, known: DataFrame, word: str = "word", candidate: str = "candidate") -> DataFrame:
    """(word, candidate, distance) for every word and known word one or two
    edits apart; a swap of two characters is two edits.

    Both tables hold different words in the column named; nulls match nothing.
    They are counted first, so that the memory of a task does not grow with them.
    Further columns of `known` come along, and all rows of a word lie in one
    partition, so that ranking them takes neither a join nor a shuffle.
    """
    more = [c for c in known.columns if c != candidate]
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(words.count() + known.count()) // TASK_WORDS))
    keyed = lambda df, name, slack, *more: df.select(name, *more, F.explode(F.concat(
        _deletions(col_of(name)), _thirds(col_of(name), slack))).alias("key")).repartition(tasks, "key")
    distance = F.levenshtein(word, candidate, EDITS)
    return (keyed(words, word, EDITS).join(keyed(known, candidate, 0, *more), "key")
            .select(word, candidate, distance.alias("distance"), *more).where("distance > 0")
            .repartition(tasks, word).distinct())
