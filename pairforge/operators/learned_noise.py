"""Letter errors as frequent as in real corrections.

From pairs of a noisy and a clean word, each kind of letter error gets a rate:
how often it was made for each place where it could have been.  New text then
gets every error at that rate, at most one in a word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.functions.draws import Draws
from pairforge.functions.text import chars, word_change

KNOWN_WORDS = 100_000  # words whose places a task keeps at hand


def error_rates(pairs: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(kind, clean_part, noisy_part, rate) from rows (noisy, clean, count).

    Words that differ by more than one letter error are left out.  A letter can
    be replaced or dropped wherever it stands, two letters swapped wherever they
    meet, and a letter added at both ends of a word and between all letters."""
    words = stored(pairs.select(word_change(F.col("noisy"), F.col("clean")).alias("change"), "clean", "count").where("change.kind <> 'other'"))
    made = words.where("change.kind <> 'same'").groupBy("change").agg(F.sum("count").alias("made")).select("change.*", "made")
    letters = chars("clean")
    neighbours = F.zip_with(F.slice(letters, 1, F.size(letters) - 1), F.slice(letters, 2, F.size(letters)), lambda a, b: F.concat(a, b))
    places = (words.where("clean <> ''").select("count", F.explode(F.concat(letters, neighbours)).alias("clean_part"))
              .groupBy("clean_part").agg(F.sum("count").alias("places"))
              .unionByName(words.agg(F.lit("").alias("clean_part"), F.sum(F.col("count") * (F.length("clean") + 1)).alias("places"))))
    return made.join(places, "clean_part").select("kind", "clean_part", "noisy_part", (F.col("made") / F.col("places")).alias("rate"))


def error_maker(rates: list[tuple[str, str, str, float]]) -> Callable[[str, float], str]:
    """A function of a word and a uniform draw that gives the word, mostly as it was.

    Rates of a word that add up to more than 1 are scaled to 1.  A word of one
    letter never loses it."""
    options = defaultdict(list)
    for kind, clean_part, noisy_part, rate in sorted(rates):
        options[clean_part, True].append((noisy_part, rate))
        if kind != "delete":
            options[clean_part, False].append((noisy_part, rate))
    sums = {part: list(accumulate(rate for _, rate in found)) for part, found in options.items()}

    @lru_cache(KNOWN_WORDS)
    def places(word: str) -> tuple[list[tuple[int, tuple[str, bool]]], list[float]]:
        found = [(at, (word[at:at + size], len(word) > 1)) for size in (0, 1, 2) for at in range(len(word) + 1 - size)]
        found = [(at, part) for at, part in found if part in sums]
        return found, list(accumulate(sums[part][-1] for _, part in found))

    def change(word: str, draw: float) -> str:
        found, until = places(word)
        if not found:
            return word
        draw *= max(1.0, until[-1])
        nth = bisect_right(until, draw)
        if nth == len(found):
            return word
        at, part = found[nth]
        one = bisect_right(sums[part], draw - (until[nth - 1] if nth else 0.0))
        return word[:at] + options[part][min(one, len(options[part]) - 1)][0] + word[at + len(part[0]):]

    return change


def with_errors(texts: DataFrame, rates: DataFrame, keys: list[str], text: str, seed: int = 42) -> DataFrame:
    """(keys, noisy, clean, errors) for texts whose words are parted by single spaces.

    ``keys`` tell rows apart, and with the seed they fix all draws.  The rates,
    at most one for each kind and pair of letters, go to every task."""
    learned = [tuple(r) for r in rates.select("kind", "clean_part", "noisy_part", "rate").collect()]
    draw = Draws(seed, *(F.col(k) for k in keys))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        change = error_maker(learned)
        for batch in batches:
            noisy, errors = [], []
            for clean, draws in zip(batch["clean"], batch["draws"]):
                words = clean.split(" ")
                changed = [change(w, u) for w, u in zip(words, draws)]
                noisy.append(" ".join(changed))
                errors.append(sum(a != b for a, b in zip(words, changed)))
            yield batch[keys].assign(noisy=noisy, clean=batch["clean"], errors=errors)

    draws = F.transform(F.split("clean", " "), lambda _, i: draw(i))
    types = ", ".join(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys)
    return (texts.select(*keys, F.col(text).alias("clean")).where("clean is not null").withColumn("draws", draws)
            .mapInPandas(write, f"{types}, noisy string, clean string, errors int"))
