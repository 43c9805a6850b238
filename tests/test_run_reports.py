"""Reports on corrector runs and chunk pairs against plain Python versions."""
import collections
import json
import math
import statistics

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pairforge.operators.corrector import apply_corrector
from pairforge.plans import corpus, evaluation
from pairforge.sources import tables as tb
from test_evaluation_tables import close, lev, norm, outputs, rate  # outputs is a fixture


@pytest.fixture(scope="module")
def rows(outputs):
    """(run_id, output_id, utterance_key, reference, output, CER %, WER %) of every output."""
    out = []
    for run, items in outputs.items():
        for r in items:
            ref, hyp = norm(r["reference"]), norm(r["corrected"])
            out.append((run, r["output_id"], r["utterance_key"], ref, hyp,
                        rate(ref, hyp) * 100, rate(ref.split(), hyp.split()) * 100))
    return out


def mean(values):
    return sum(values) / len(values)


def test_compare_runs(spark, sf001, rows):
    by = collections.defaultdict(lambda: collections.defaultdict(list))
    for run, _, utterance, _, _, cer, _ in rows:
        by[run][utterance].append(cer)
    got = {(r["run_a"], r["run_b"]): r for r in evaluation.compare_runs(spark, sf001).collect()}
    want = {(a, b) for a in by for b in by if a < b and by[a].keys() & by[b].keys()}
    assert got.keys() == want and want
    for (a, b), r in got.items():
        d = [mean(by[a][u]) - mean(by[b][u]) for u in by[a].keys() & by[b].keys()]
        assert r["utterances"] == len(d) == r["a_better"] + r["b_better"] + r["equal"]
        assert r["a_better"] == sum(x < -1e-9 for x in d) and r["b_better"] == sum(x > 1e-9 for x in d)
        assert close(r["mean_diff"], mean(d))
        assert close(r["std_err"], statistics.stdev(d) / math.sqrt(len(d)) if len(d) > 1 else None)


def test_length_analysis(spark, sf001, rows):
    groups = collections.defaultdict(list)
    for run, _, _, ref, hyp, cer, wer in rows:
        groups[run, len(ref.split())].append((len(hyp.split()), cer, wer))
    got = {(r["run_id"], r["ref_words"]): r for r in evaluation.length_analysis(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, items in groups.items():
        r = got[key]
        assert (r["rows"], r["empty_outputs"]) == (len(items), sum(n == 0 for n, _, _ in items))
        for i, name in enumerate(("out_words", "cer_pct", "wer_pct")):
            assert close(r[name], mean([x[i] for x in items]))


def test_per_error_type_scores(spark, sf001, rows):
    def label(text):
        try:
            found = json.loads(text or "")
        except ValueError:
            return "unknown"
        if not isinstance(found, list) or not found or not isinstance(found[0], dict):
            return "unknown"
        value = next((found[0][k] for k in ("error_type", "error", "pattern", "type") if found[0].get(k)), "unknown")
        return value if isinstance(value, str) else json.dumps(value)

    latest = {}
    for n in sorted(pq.read_table(f"{sf001}/utterance_notes.parquet").to_pylist(), key=lambda n: (n["noted_at"], n["note_id"])):
        latest[n["utterance_key"]] = label(n["analysis"])
    groups = collections.defaultdict(list)
    for run, _, utterance, ref, hyp, cer, wer in rows:
        groups[run, latest.get(utterance, "unknown")].append((cer, wer, 100.0 * (ref == hyp)))
    got = {(r["run_id"], r["error_type"]): r for r in evaluation.per_error_type_scores(spark, sf001).collect()}
    assert got.keys() == groups.keys() and len({k[1] for k in got}) > 2
    for key, items in groups.items():
        assert got[key]["rows"] == len(items)
        for i, name in enumerate(("cer_pct", "wer_pct", "exact_pct")):
            assert close(got[key][name], mean([x[i] for x in items]))


def test_row_tables_and_extremes(spark, sf001, rows, outputs):
    got = {r["output_id"]: r for r in evaluation.score_pairs(spark, sf001).collect()}
    assert len(got) == len(rows)
    assert all(close(got[r[1]]["cer_pct"], r[5]) and close(got[r[1]]["wer_pct"], r[6]) for r in rows)
    sides = collections.defaultdict(list)
    for r in sorted(evaluation.best_worst_k(spark, sf001).collect(), key=lambda r: r["rank"]):
        sides[r["run_id"], r["side"]].append(r["cer_pct"])
    for run in outputs:
        cer = sorted(r[5] for r in rows if r[0] == run)
        assert all(map(close, sides[run, "best"], cer[:10])) and all(map(close, sides[run, "worst"], cer[::-1][:10]))
        assert len(sides[run, "best"]) == len(sides[run, "worst"]) == min(10, len(cer))
    improved = []
    for r in outputs[1]:
        ref = norm(r["reference"])
        improved.append((rate(ref, norm(r["asr_prediction"])) - rate(ref, norm(r["corrected"]))) * 100)
    top = [r["improvement"] for r in evaluation.most_improved_k(spark, sf001).collect()]
    assert len(top) == min(20, len(improved)) and all(map(close, top, sorted(improved, reverse=True)))


def test_corpus_rates_and_character_accuracy(spark, sf001, outputs):
    micro = {r["run_id"]: r for r in evaluation.micro_cer_wer(spark, sf001).collect()}
    chars = {r["run_id"]: r["char_accuracy"] for r in evaluation.char_position_accuracy(spark, sf001).collect()}
    for run, items in outputs.items():
        pairs = [((r["reference"] or "").strip(), (r["corrected"] or "").strip()) for r in items]
        assert micro[run]["char_edits"] == sum(lev(r, h) for r, h in pairs)
        assert micro[run]["word_edits"] == sum(lev(r.split(), h.split()) for r, h in pairs)
        assert close(chars[run], mean([sum(map(str.__eq__, r, h)) / max(len(r), len(h), 1) for r, h in pairs]))


def test_leaderboard_with_and_without_common_utterances(spark, tmp_path):
    # made-up outputs: run 2 is right on both shared utterances, run 1 on one
    def table(name, data):
        spark.createDataFrame(data, tb.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"), mode="overwrite")

    def output(i, run, utterance, text):
        return (i, run, utterance, "abcd", "abxx", text, 1.0, None, None)

    table("eval_runs", [(1, "first", None, None, None, None, None), (2, "second", None, None, None, None, None)])
    table("model_outputs", [output(1, 1, "u", "abcd"), output(2, 1, "v", "abcx"), output(3, 2, "u", "abcd"),
                            output(4, 2, "v", "abcd"), output(4, 2, "v", "abcd"), output(5, 1, "w", "")])
    got = {tuple(r) for r in evaluation.run_leaderboard(spark, str(tmp_path)).collect()}
    assert got == {(2, "second", 2, 0.0, 0.0, 1), (1, "first", 2, 12.5, 50.0, 2)}
    table("model_outputs", [output(1, 1, "u", "abcd"), output(2, 2, "v", "abcd")])
    got = {tuple(r) for r in evaluation.run_leaderboard(spark, str(tmp_path)).collect()}
    assert got == {(1, "first", 0, None, None, 1), (2, "second", 0, None, None, 2)}


def test_chunk_alignment_quality(spark, sf01):
    records = {r["row_id"]: r["file_name"] for r in tb.pair_records(spark, sf01).select("row_id", "file_name").collect()}
    pairs = collections.defaultdict(list)
    for r in corpus.aligned_chunks(spark, sf01).collect():
        noisy, clean = r["noisy_chunk"], r["clean_chunk"]
        pairs[records[r["row_id"]]].append((len(noisy.split()) != len(clean.split()), lev(noisy, clean) / len(clean)))
    got = {r["file_name"]: r for r in corpus.chunk_alignment_quality(spark, sf01).collect()}
    assert got.keys() == set(records.values()) and pairs
    for name, r in got.items():
        items = pairs[name]
        assert (r["chunk_pairs"], r["differing"]) == (len(items), sum(d for d, _ in items))
        assert close(r["differing_share"], mean([d for d, _ in items]) if items else None)
        assert close(r["drift"], mean([x for _, x in items]) if items else None)


def test_corrector_keeps_each_output_with_its_input(spark):
    # a made-up corrector that fails on batches above the set size
    def factory():
        def correct(texts: pd.Series) -> pd.Series:
            assert len(texts) <= 16
            return texts.str.upper()
        return correct

    df = spark.createDataFrame([(i, None if i % 10 == 0 else f"text {i}") for i in range(100)], "id long, text string")
    got = {r["id"]: (r["input_text"], r["prediction"]) for r in apply_corrector(df.repartition(3), "id", "text", factory).collect()}
    assert got == {i: ("", "") if i % 10 == 0 else (f"text {i}", f"TEXT {i}") for i in range(100)}
