"""Evaluation jobs over the provided corrector outputs against a plain-Python
evaluation of the same rows (normal form, edit distances, corpus BLEU,
ROUGE), written from the metric definitions."""
import collections
import math
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from pairforge.plans import evaluation

KEEP = re.compile(r"[^\u0D80-\u0DFF\u200Da-z0-9\s]")


def norm(x):
    t = unicodedata.normalize("NFC", x or "").lower()
    return " ".join(KEEP.sub(" ", t).split())


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def rate(r, h):
    if len(r) == 0:
        return 0.0 if len(h) == 0 else 1.0
    return lev(r, h) / len(r)


def grams(ws, n):
    return collections.Counter(tuple(ws[i:i + n]) for i in range(len(ws) - n + 1))


def corpus_bleu(pairs):
    m, t = [0] * 4, [0] * 4
    hyp_len = ref_len = 0
    for h, r in pairs:
        hyp_len += len(h)
        ref_len += len(r)
        for n in range(1, 5):
            m[n - 1] += sum((grams(h, n) & grams(r, n)).values())
            t[n - 1] += max(len(h) - n + 1, 0)
    if hyp_len == 0 or min(t) == 0:
        return 0.0
    logs, zeros = 0.0, 0
    for n in range(4):
        if m[n] > 0:
            logs += math.log(m[n] / t[n])
        else:
            zeros += 1
            logs += math.log(1.0 / (2 ** zeros * t[n]))
    bp = 1.0 if hyp_len >= ref_len else math.exp(1 - ref_len / hyp_len)
    return 100.0 * bp * math.exp(logs / 4)


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def f1(overlap, nh, nr):
    if nh == 0 or nr == 0 or overlap == 0:
        return 0.0
    p, r = overlap / nh, overlap / nr
    return 2 * p * r / (p + r)


@pytest.fixture(scope="module")
def outputs(sf001):
    rows = pq.read_table(f"{sf001}/model_outputs.parquet").to_pylist()
    once = {}
    for r in rows:
        once.setdefault(r["output_id"], r)
    by_run = collections.defaultdict(list)
    for r in once.values():
        by_run[r["run_id"]].append(r)
    return by_run


def test_evaluate_corrector_matches_python(spark, sf001, outputs):
    got = {r["run_id"]: r for r in evaluation.evaluate_corrector(spark, sf001, write=False).collect()}
    assert set(got) == set(outputs)
    for run, rows in outputs.items():
        pairs = [(norm(r["reference"]), norm(r["corrected"])) for r in rows]
        g = got[run]
        assert g["rows"] == len(rows)
        cer = sum(rate(r, h) for r, h in pairs) / len(pairs) * 100
        wer = sum(rate(r.split(), h.split()) for r, h in pairs) / len(pairs) * 100
        exact = sum(r == h for r, h in pairs) / len(pairs) * 100
        bleu = corpus_bleu([(h.split(), r.split()) for r, h in pairs])
        for name, want in (("cer_pct", cer), ("wer_pct", wer), ("exact_pct", exact), ("bleu", bleu)):
            assert math.isclose(g[name], want, rel_tol=1e-9, abs_tol=1e-9), (run, name, g[name], want)


def test_rouge_scores_match_python(spark, sf001, outputs):
    got = {(r["run_id"], r["mode"]): r for r in evaluation.rouge_scores(spark, sf001).collect()}

    def latin(x):
        return re.sub(r"[^a-z0-9]+", " ", (x or "").lower()).split()

    for run, rows in outputs.items():
        for mode, tok in (("latin", latin), ("unicode", lambda x: norm(x).split())):
            r1, rl = [], []
            for r in rows:
                h, ref = tok(r["corrected"]), tok(r["reference"])
                r1.append(f1(sum((collections.Counter(h) & collections.Counter(ref)).values()), len(h), len(ref)))
                rl.append(f1(lcs(h, ref), len(h), len(ref)))
            g = got[(run, mode)]
            assert math.isclose(g["rouge1"], sum(r1) / len(r1), rel_tol=1e-9, abs_tol=1e-12), (run, mode)
            assert math.isclose(g["rougeL"], sum(rl) / len(rl), rel_tol=1e-9, abs_tol=1e-12), (run, mode)


def row_rates(rows):
    """Per row (cer, wer, cer_before, wer_before) as fractions."""
    out = []
    for r in rows:
        ref, hyp, asr = norm(r["reference"]), norm(r["corrected"]), norm(r["asr_prediction"])
        out.append((rate(ref, hyp), rate(ref.split(), hyp.split()),
                    rate(ref, asr), rate(ref.split(), asr.split())))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_summary_stats_match_python(spark, sf001, outputs):
    got = {(r["run_id"], r["metric"]): r for r in evaluation.summary_stats(spark, sf001).collect()}
    for run, rows in outputs.items():
        rates = row_rates(rows)
        for metric, idx in (("CER", 0), ("WER", 1)):
            v = sorted(x[idx] * 100 for x in rates)
            n = len(v)
            mean = sum(v) / n
            median = v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
            std = math.sqrt(sum((x - mean) ** 2 for x in v) / n)
            g = got[(run, metric)]
            for name, want in (("mean", mean), ("median", median), ("std", std), ("min", v[0]), ("max", v[-1])):
                assert close(g[name], want), (run, metric, name, g[name], want)


def test_histogram_counts_match_python(spark, sf001, outputs):
    got = collections.defaultdict(dict)
    for r in evaluation.histogram_50(spark, sf001).collect():
        got[(r["run_id"], r["metric"])][r["bin"]] = r["count"]
    for run, rows in outputs.items():
        rates = row_rates(rows)
        for metric, idx in (("CER", 0), ("WER", 1)):
            v = [x[idx] * 100 for x in rates]
            lo, hi = min(v), max(v)
            want = collections.Counter()
            for x in v:
                b = 1 if hi == lo else min(50, int((x - lo) / ((hi - lo) / 50)) + 1)
                want[b] += 1
            assert got[(run, metric)] == dict(want), (run, metric)


def test_improvement_and_relative_match_python(spark, sf001, outputs):
    classes = {(r["run_id"], r["metric"], r["class"]): r["count"]
               for r in evaluation.improvement_classes(spark, sf001).collect()}
    rel = {(r["run_id"], r["metric"]): r for r in evaluation.relative_improvement(spark, sf001).collect()}
    for run, rows in outputs.items():
        rates = row_rates(rows)
        for metric, after, before in (("CER", 0, 2), ("WER", 1, 3)):
            want = collections.Counter({"improved": 0, "degraded": 0, "unchanged": 0})
            for x in rates:
                change = x[before] - x[after]
                want["improved" if change > 0.01 else "degraded" if change < -0.01 else "unchanged"] += 1
            for cls, n in want.items():
                assert classes[(run, metric, cls)] == n, (run, metric, cls)
            b = sum(x[before] for x in rates) / len(rates) * 100
            a = sum(x[after] for x in rates) / len(rates) * 100
            g = rel[(run, metric)]
            assert close(g["reduction"], b - a)
            assert close(g["relative_pct"], (b - a) / b * 100 if b - a > 0 and b > 0 else None)


def test_performance_categories_match_python(spark, sf001, outputs):
    got = {(r["run_id"], r["category"]): r for r in evaluation.performance_categories(spark, sf001).collect()}
    names = ["Excellent (<5%)", "Good (5-10%)", "Fair (10-20%)", "Poor (20-30%)", "Very Poor (>30%)"]
    for run, rows in outputs.items():
        counts = collections.Counter()
        for x in row_rates(rows):
            c = x[0] * 100
            counts[names[0] if c < 5 else names[1] if c < 10 else names[2] if c < 20 else
                   names[3] if c < 30 else names[4]] += 1
        top = min(counts, key=lambda k: (-counts[k], k))
        assert {k[1] for k in got if k[0] == run} == set(counts)
        for cat, n in counts.items():
            g = got[(run, cat)]
            pct = n / len(rows) * 100
            assert g["count"] == n and close(g["pct"], pct)
            assert g["dominant"] == (cat == top) and g["majority"] == (cat == top and pct > 50)
