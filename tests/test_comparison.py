"""Votes, intervals and as-of notes against plain-Python versions."""
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairforge.functions import metrics as M
from pairforge.functions.consensus import consensus, distance
from pairforge.plans import comparison, evaluation
from pairforge.sources import tables as tb
from test_correction import edit_distance


def test_no_single_change_brings_the_vote_closer():
    rng = random.Random(3)
    for _ in range(150):
        base = rng.choices("abcde", k=rng.randint(0, 6))
        votes = [[w for w in base if rng.random() > 0.2] + rng.choices("xab", k=rng.randint(0, 2)) for _ in range(rng.randint(1, 6))]
        total = lambda text: sum(edit_distance(text, v) for v in votes)
        text = consensus(votes)
        assert all(distance(text, v) == edit_distance(text, v) for v in votes)
        changed = [text[:i] + text[i + 1:] for i in range(len(text))]
        changed += [text[:i] + [w] + text[i + k:] for k in (0, 1) for i in range(len(text) + 1 - k) for w in "abcdexz"]
        assert total(text) <= min(map(total, [*votes, *changed]))
        most, times = Counter(map(tuple, votes)).most_common(1)[0]
        assert 2 * times <= len(votes) or text == list(most)


def test_vote_outputs(spark, sf001):
    got = {r["utterance_key"]: r for r in comparison.vote_outputs(spark, sf001).collect()}
    outputs = evaluation.normalize_outputs(spark, sf001).join(tb.model_outputs_once(spark, sf001), "output_id").collect()
    latest = {}
    for r in sorted(outputs, key=lambda r: (r["produced_at"], r["output_id"])):
        latest[r["utterance_key"], r["run_id"]] = r
    votes = {}
    for (utterance, _), r in latest.items():
        votes.setdefault(utterance, []).append(r)
    assert got.keys() == votes.keys()
    for utterance, rows in votes.items():
        r, reference = got[utterance], rows[0]["reference_norm"]
        assert r["voters"] == len(rows) and r["voted"] == " ".join(consensus(sorted(v["corrected_norm"].split() for v in rows)))
        cer = edit_distance(reference, r["voted"]) / len(reference) if reference else float(bool(r["voted"]))
        assert r["cer_pct"] == pytest.approx(100 * cer)


def test_notes_known_when_an_output_was_produced(spark, data_root):
    sf = f"{data_root}/sf0.01"
    notes = {}
    for n in tb.read_table(spark, sf, "utterance_notes").collect():
        notes.setdefault(n["utterance_key"], []).append((n["noted_at"], n["note_id"]))
    want = {}
    for o in tb.model_outputs_once(spark, sf).collect():
        before = [n for n in notes.get(o["utterance_key"], []) if n[0] <= o["produced_at"]]
        want[o["output_id"]] = (o["run_id"], max(before)[1] if before else None)
    got = comparison.notes_at_scoring(spark, sf).collect()
    assert len(got) == len(want) and {r["output_id"]: (r["run_id"], r["note_id"]) for r in got} == want
    assert {r["error_type"] is None for r in got if r["note_id"] is None} == {True}
    assert len({r["error_type"] for r in got}) > 3


def test_bootstrap_interval(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = {(r["run_a"], r["run_b"]): r for r in comparison.bootstrap_runs(spark, sf).collect()}
    sums = {}
    for r in evaluation.scored(spark, sf).groupBy("run_id", "utterance_key").agg(*M.bleu_sums()).collect():
        sums.setdefault(r["run_id"], {})[r["utterance_key"]] = np.array([r[c] for c in comparison.COUNTS], float)
    assert set(got) == {(a, b) for a in sums for b in sums if a < b and sums[a].keys() & sums[b].keys()}
    rng = np.random.default_rng(1)
    for (a, b), r in list(got.items())[:6]:
        shared = sorted(sums[a].keys() & sums[b].keys())
        x, y = (np.stack([sums[run][u] for u in shared]) for run in (a, b))
        assert r["utterances"] == len(shared)
        assert r["bleu_a"] == pytest.approx(plain_bleu(x.sum(axis=0))) and r["diff"] == pytest.approx(r["bleu_a"] - plain_bleu(y.sum(axis=0)))
        if len(shared) >= 50:
            draws = rng.multinomial(len(shared), [1 / len(shared)] * len(shared), 4000)
            low, high = np.percentile([plain_bleu(d @ x) - plain_bleu(d @ y) for d in draws], [2.5, 97.5])
            assert abs(r["low"] - low) < 0.15 * (high - low) and abs(r["high"] - high) < 0.15 * (high - low)


def plain_bleu(c):
    hyp, ref, m, t = c[0], c[1], c[2:6], c[6:10]
    if not hyp or not all(t):
        return 0.0
    logs, zeros = 0, 0
    for a, b in zip(m, t):
        zeros += a == 0
        logs += math.log(a / b if a else 1 / (2 ** zeros * b))
    return 100 * math.exp(logs / 4 + min(0, 1 - ref / hyp))


def test_seen_and_unseen_texts(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = comparison.score_unseen_texts(spark, sf).collect()
    per_run = Counter()
    for r in rows:
        per_run[r["run_id"]] += r["rows"]
    assert per_run == {r["run_id"]: r["count"] for r in tb.model_outputs_once(spark, sf).groupBy("run_id").count().collect()}
    every = {r["run_id"]: r["cer_pct"] for r in evaluation.macro_cer_wer(spark, sf).collect()}
    for run, n in per_run.items():
        assert sum(r["cer_pct"] * r["rows"] for r in rows if r["run_id"] == run) / n == pytest.approx(every[run])
