"""Alerts when the errors of a run stay above their starting level.

A run's level starts at 0.  Each output after the first ones adds its error
rate less the mean of those first ones and an allowance; the level never falls
below 0, and once it passes the limit an alert is given and it returns to 0.

The level depends on all outputs before, so it seems to need them in one
sequence.  But a quarter of an hour of outputs maps any level to a new one in
few distinct ways: either the level moves by a fixed amount, or it reached an
end on the way and no longer matters.  These maps are computed side by side,
and only they are put in sequence.  Rates are held as whole numbers, so the
result does not depend on how outputs were grouped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairforge.operators.topk import top_k_per_group

FIRST = 100           # outputs that set the starting level
ALLOWANCE = 5         # percentage points above it that are no drift
LIMIT = 400           # summed percentage points that give an alert
UNITS = 10 ** 8       # of one percentage point
SLOT_MINUTES = 15
_MAP = "starts array<long>, moves array<boolean>, levels array<long>, alerts array<long>"


def level_map(steps: Iterable[int], limit: int) -> tuple[list[int], list[bool], list[int], list[int]]:
    """What steps do to every level from 0 to ``limit``.

    Returns ranges of levels by their first one; whether the range moves as a
    whole; by how much it moves, or else the one level it ends at; and alerts.
    """
    low, high, shift = 0, limit, 0  # levels that have met neither end yet
    below, above = [], []           # [first level, level now, alerts] of the others, ascending
    for step in steps:
        for part in (below, above):
            for one in part:
                one[1] += step
                if one[1] > limit:
                    one[1], one[2] = 0, one[2] + 1
                elif one[1] < 0:
                    one[1] = 0
        if low <= high:
            shift += step
            if low + shift < 0:
                below.append([low, 0, 0])
                low = min(high + 1, -shift)
            if low <= high and high + shift > limit:
                cut = max(low, limit - shift + 1)
                above.insert(0, [cut, 0, 1])
                high = cut - 1
        for part in (below, above):
            if len(part) > 1:
                part[:] = [one for i, one in enumerate(part) if i == 0 or one[1:] != part[i - 1][1:]]
    middle = [[low, shift, 0]] if low <= high else []
    ranges = below + middle + above
    return ([r[0] for r in ranges], [r is middle[0] if middle else False for r in ranges],
            [r[1] for r in ranges], [r[2] for r in ranges])


def _maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [level_map((steps - base).tolist(), LIMIT * UNITS * FIRST) for steps, base in zip(batch["steps"], batch["base"])]
        yield pd.concat([batch[["run_id", "day", "slot"]].reset_index(drop=True),
                         pd.DataFrame(found, columns=["starts", "moves", "levels", "alerts"])], axis=1)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for run, slots in zip(batch["run_id"], batch["slots"]):
            level, out = 0, {}
            for slot in slots:
                at = bisect_right(slot["starts"], level) - 1
                level = slot["levels"][at] + (level if slot["moves"][at] else 0)
                out[slot["day"]] = (out.get(slot["day"], (0, 0))[0] + slot["alerts"][at], level)
            yield pd.DataFrame({"run_id": run, "day": list(out), "alerts": [a for a, _ in out.values()],
                                "level": [s / (UNITS * FIRST) for _, s in out.values()]})


def daily_alerts(scores: DataFrame) -> DataFrame:
    """Outputs, alerts and last level of each run and day.

    ``scores`` has run_id, output_id, scored_at and cer (a fraction); rows with
    equal output_id are copies.  It is read three times, so store it first.
    """
    rate = F.round(F.col("cer") * (100 * UNITS)).cast("long")
    rows = scores.dropDuplicates(["output_id"]).select("run_id", F.struct("scored_at", "output_id").alias("place"), rate.alias("rate"))
    # the first outputs of each run: one row a run remains
    first = (top_k_per_group(rows.withColumn("key", F.col("place.output_id")), "run_id", ["place"], FIRST, "key")
             .groupBy("run_id").agg(F.sum("rate").alias("sum"), F.max("place").alias("last")))
    day = F.to_date("place.scored_at")
    slot = F.floor((F.hour("place.scored_at") * 60 + F.minute("place.scored_at")) / SLOT_MINUTES)
    later = rows.join(F.broadcast(first), "run_id").where("place > last")
    slots = (later.groupBy("run_id", day.alias("day"), slot.alias("slot"), (F.col("sum") + ALLOWANCE * UNITS * FIRST).alias("base"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "rate"))).alias("rows"))
             .select("run_id", "day", "slot", "base", F.transform("rows", lambda r: r["rate"] * FIRST).alias("steps")))
    maps = slots.mapInPandas(_maps, f"run_id long, day date, slot long, {_MAP}")
    levels = (maps.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("day", "slot", "starts", "moves", "levels", "alerts"))).alias("slots"))
              .mapInPandas(_follow, "run_id long, day date, alerts long, level double"))
    return (rows.groupBy("run_id", day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
            .join(levels, ["run_id", "day"], "left").fillna(0, ["alerts", "level"]).select("run_id", "day", "rows", "alerts", "level"))
