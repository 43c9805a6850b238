"""Drift alerts against a plain sequence of levels."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.text import normalize_code_mixed
from pairforge.operators import drift
from pairforge.sources import tables as tb
from pairforge.streaming import arrivals


def test_level_map_equals_single_steps():
    draw = random.Random(11)
    for size in (0, 1, 5, 40, 200):
        for low, high in ((-9, 9), (-3, 8), (-9, 4), (-60, 90)):
            steps = [draw.randint(low, high) for _ in range(size)]
            starts, moves, levels, alerts = drift.level_map(steps, 50)
            assert starts == sorted(set(starts)) and starts[0] == 0
            for begin in range(51):
                level, count = begin, 0
                for step in steps:
                    level = max(level + step, 0)
                    if level > 50:
                        level, count = 0, count + 1
                at = max(i for i, s in enumerate(starts) if s <= begin)
                assert (levels[at] + (begin if moves[at] else 0), alerts[at]) == (level, count)


def in_sequence(rows):
    """(run, day) -> rows, alerts, level, one output after the other."""
    runs, out = defaultdict(list), {}
    for run, place, day, cer in sorted({tuple(r) for r in rows}):
        runs[run].append((place, day, cer * 100))
    for run, outputs in runs.items():
        mean = sum(c for _, _, c in outputs[:100]) / 100
        level = 0.0
        for i, (_, day, c) in enumerate(outputs):
            count, alerts, _ = out.get((run, day), (0, 0, 0.0))
            if i >= 100:
                level = max(level + c - mean - 5, 0.0)
                if level > 400:
                    level, alerts = 0.0, alerts + 1
            out[run, day] = (count + 1, alerts, round(level, 4))
    return out


def test_any_order_of_landing_gives_the_same_alerts(spark, sf01, tmp_path):
    outputs = tb.read_table(spark, sf01, "model_outputs").withColumn("part", F.pmod(F.hash("output_id", "latency_ms"), F.lit(4)))
    landing, scores, checkpoint = (str(tmp_path / x) for x in ("landing", "scores", "checkpoint"))
    for part in (3, 0, 2, 1, 0):  # one slice is sent again at the end
        outputs.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{landing}/model_outputs-{part}")
        if part != 0:  # the job stops and starts again in between
            arrivals.run_drift_alerts(spark, landing, scores, checkpoint, files_per_batch=1)
    got = arrivals.run_drift_alerts(spark, landing, scores, checkpoint)
    cer = M.cer(normalize_code_mixed("reference"), normalize_code_mixed("corrected"))
    want = in_sequence(outputs.select("run_id", F.struct("scored_at", "output_id"), F.to_date("scored_at"), cer).collect())
    assert {(r["run_id"], r["day"]): (r["rows"], r["alerts"], round(r["level"], 4)) for r in got.collect()} == want


def test_runs_that_get_worse_give_alerts(spark):
    draw = random.Random(2)
    start = datetime(2026, 3, 1)  # made-up scores: run 2 gets worse half-way, run 3 has few outputs
    rows = [(run, n * 10 + run, start + timedelta(minutes=draw.randrange(8000)), draw.random() / 4)
            for run, size in ((1, 900), (2, 900), (3, 100)) for n in range(size)]
    rows = [(run, key, at, cer + 0.2 * (run == 2 and at.day > 3)) for run, key, at, cer in rows]
    scores = spark.createDataFrame(rows + rows[:50], "run_id long, output_id long, scored_at timestamp_ntz, cer double")
    want = in_sequence([(run, (at, key), at.date(), cer) for run, key, at, cer in rows])
    got = {(r["run_id"], r["day"]): (r["rows"], r["alerts"], round(r["level"], 4)) for r in drift.daily_alerts(scores).collect()}
    assert got == want
    alerts = {run: sum(a for (r, _), (_, a, _) in got.items() if r == run) for run in (1, 2, 3)}
    assert alerts[2] > 5 and alerts[3] == 0
