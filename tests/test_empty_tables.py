"""Jobs that write or stream return an empty table when there is no input."""
import pytest

from pairforge.plans import comparison, correction, finetune, generate, publish
from pairforge.sources import tables as tb
from pairforge.streaming import arrivals, upsert


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in tb.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    publish.publish_splits, finetune.prepare_finetune_data, arrivals.stream_score_outputs, upsert.upsert_annotated,
    arrivals.drift_alerts, publish.split_without_leaks,
    comparison.vote_outputs, comparison.bootstrap_runs, correction.correct_with_channel, correction.fit_letter_channel,
    generate.noise_from_corrections])
def test_no_input_gives_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0
