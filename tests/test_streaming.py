"""Tests for streaming jobs: failure recovery, late data and duplicate rows."""

import pyarrow.parquet as pq
import pytest

from civiclake.sources.buckets import BucketedTable, Buckets
from civiclake.streaming import expected_sql, party_figures, responses
from tests.builders import deputy_document, response, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal

STREAMING_TABLES = (
    "roster_responses",
    "deputy_responses",
    "alignment_responses",
    "alignment_raw",
)
STATIC_TABLES = ("deputies_raw", "crosswalk_raw")

# (job, dataset whose write is interrupted, SQL for the expected result)
JOBS = (
    (
        responses.stream_current_deputies,
        "current_deputies",
        expected_sql.CURRENT_DEPUTIES,
    ),
    (
        responses.stream_ingest_alignment,
        "alignment_streamed",
        expected_sql.ALIGNMENT_LOADS,
    ),
    (responses.stream_fetch_health, "fetch_health", expected_sql.FETCH_HEALTH),
    (
        party_figures.stream_party_alignment,
        "party_alignment",
        expected_sql.PARTY_ALIGNMENT,
    ),
    (
        party_figures.stream_party_alignment,
        "streamed_alignment",
        expected_sql.PARTY_ALIGNMENT,
    ),
    (
        party_figures.stream_party_switches,
        "party_switches",
        expected_sql.PARTY_SWITCHES,
    ),
)


@pytest.mark.parametrize(
    ("job", "dataset", "expected"), JOBS, ids=[job[1] for job in JOBS]
)
def test_stream_recovers_from_failure_and_handles_late_data(
    spark, sample_data, lake, tmp_path, stop_write, job, dataset, expected
):
    data_dir = tmp_path / "data"

    def write_batch(tables, name, row_slice):
        for table in tables:
            rows = pq.read_table(
                sample_data / "sf0.01" / f"{table}.parquet"
            ).to_pylist()
            write_table(
                data_dir / f"{table}.parquet" / f"{name}.parquet",
                table,
                rows[row_slice],
            )

    write_batch(STATIC_TABLES, "all", slice(None))
    write_batch(STREAMING_TABLES, "first", slice(0, None, 3))
    write_batch(STREAMING_TABLES, "second", slice(1, None, 3))
    with stop_write(dataset, after=1):
        job(spark, str(data_dir), lake.root)
    assert_matches_sql(job(spark, str(data_dir), lake.root), expected, data_dir)

    write_batch(STREAMING_TABLES, "late-and-repeated", slice(None, None, -1))
    with stop_write(dataset, after=0, completed=True):
        job(spark, str(data_dir), lake.root)
    assert_matches_sql(job(spark, str(data_dir), lake.root), expected, data_dir)

    for dataset_dir in (tmp_path / "lake" / "quarantine").glob("*"):
        quarantined_df = (
            lake.folder("quarantine", dataset_dir.name)
            .read()
            .filter("size(reasons) > 0")
        )
        assert not quarantined_df.isEmpty()
        assert_rows_equal(
            quarantined_df.select("response_id"),
            quarantined_df.select("response_id").distinct(),
        )


def test_new_rejected_rows_are_computed_once_and_quarantined_once(
    spark, lake, tmp_path, monkeypatch, capsys, stop_write
):
    original_add = Buckets.add

    def explain_and_add(buckets, df, label):
        df.explain()
        original_add(buckets, df, label)

    monkeypatch.setattr(Buckets, "add", explain_and_add)
    # The invalid payloads are synthetic test data.
    null_name_response = response(2, 1, deputy_document(1, name=None))
    batches = [
        [response(1, 1, deputy_document(1)), null_name_response, null_name_response],
        [
            response(3, 1, None),
            response(4, 1, '{"dados": '),
            response(5, 2, "{}", status=None),
        ],
        [null_name_response, response(6, None, {"dados": 1})],
    ]
    for batch_index, rows in enumerate(batches):
        file = tmp_path / "deputy_responses.parquet" / f"{batch_index}.parquet"
        write_table(file, "deputy_responses", rows)
    with stop_write("streamed_deputy_documents", after=0, completed=True):
        responses.stream_current_deputies(spark, str(tmp_path), lake.root)
    current_df = responses.stream_current_deputies(spark, str(tmp_path), lake.root)

    assert_rows_equal(current_df.select("deputy_id", "response_id"), [(1, 1)])
    quarantined_df = lake.folder("quarantine", "streamed_deputy_documents").read()
    assert_rows_equal(quarantined_df.select("response_id"), [(2,), (6,)])
    state_dataset = lake.folder("state", "quarantined_responses", "response_id bigint")
    assert_rows_equal(BucketedTable(state_dataset, "response_id").read(), [(2,), (6,)])
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Exchange" not in plans and "Join" not in plans


def test_single_deputy_batch_reads_only_its_state_bucket(spark, lake, tmp_path):
    def write_and_process_batch(name, deputy_ids, party, id_offset):
        rows = [
            response(id_offset + key, key, deputy_document(key, party=party))
            for key in deputy_ids
        ]
        write_table(
            tmp_path / "deputy_responses.parquet" / name, "deputy_responses", rows
        )
        return party_figures.stream_party_switches(spark, str(tmp_path), lake.root)

    write_and_process_batch("all.parquet", range(60), "PA", 0)
    (target_bucket,) = spark.sql("SELECT pmod(xxhash64(7L), 16)").first()
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in tmp_path.glob("lake/state/party_sightings/*/*/*.parquet"):
        if not file.parent.name.endswith(f"={target_bucket}"):
            file.write_bytes(b"damaged")
    switches_df = write_and_process_batch("one.parquet", [7], "PB", 100)
    assert_rows_equal(
        switches_df.select("deputy_id", "from_party", "to_party"), [(7, "PA", "PB")]
    )
