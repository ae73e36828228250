"""Tests that tasks which write files or keep state are idempotent under retries."""

from contextlib import suppress

import pytest

from civiclake.llm import jobs
from tests.comparing import assert_rows_equal


def _with_simulated_retries(task):
    """Wrap a task to run an interrupted attempt and a discarded full one before the final run."""

    def interrupt_halfway(batches):
        yield from batches[: (len(batches) + 1) // 2]
        raise InterruptedError

    def run_with_retries(batches):
        batches = list(batches)
        with suppress(InterruptedError):
            list(task(interrupt_halfway(batches)))
        list(task(iter(batches)))
        yield from task(iter(batches))

    return run_with_retries


@pytest.mark.parametrize(
    "job", [jobs.archived_pages, jobs.encoded_documents, jobs.packed_sequences]
)
def test_task_retries_do_not_change_result(
    spark, sample_data, settings, monkeypatch, job
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    data_dir = str(sample_data / "sf0.001")
    baseline_df = job(spark, data_dir)
    expected = baseline_df.collect()
    map_in_arrow = type(baseline_df).mapInArrow
    monkeypatch.setattr(
        type(baseline_df),
        "mapInArrow",
        lambda df, task, schema: map_in_arrow(
            df, _with_simulated_retries(task), schema
        ),
    )
    assert expected
    assert_rows_equal(job(spark, data_dir), expected)
