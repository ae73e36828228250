"""Tests for versioned datasets, lake tables, scratch storage and the relational database."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from civiclake import storage
from civiclake.session import create_small_dataframe
from civiclake.sources.buckets import BUCKETS_SETTING, BucketedTable
from civiclake.sources.lake import Lake, TableExistsError
from civiclake.sources.versions import KeyedTable, VersionedDataset
from tests.comparing import assert_rows_equal


def _make_failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('stopped'), id) AS id"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    dataset.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        dataset.replace(_make_failing_df(spark), "second")
    assert_rows_equal(VersionedDataset(spark, str(tmp_path)).read(), [(0,), (1,)])
    dataset.replace(spark.range(1), "second")
    assert_rows_equal(dataset.read(), [(0,)])


def test_labelled_write_is_idempotent(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    for label in ("batch-1", "batch-1", "batch-10"):
        dataset.append(spark.range(1), label)
    assert dataset.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        dataset.append(spark.range(1), "../elsewhere")


def test_replace_retains_old_version_and_lists_it_as_obsolete(spark, lake, tmp_path):
    dataset = lake.folder("raw", "numbers")
    first_version_path = dataset.replace(spark.range(2))
    snapshot_df = dataset.read()
    dataset.replace(spark.range(5))
    assert snapshot_df.count() == 2
    assert lake.obsolete_paths() == [first_version_path]


def test_missing_dataset_reads_as_empty_only_with_schema(spark, tmp_path):
    assert VersionedDataset(spark, str(tmp_path), "id int").read().count() == 0
    with pytest.raises(FileNotFoundError):
        VersionedDataset(spark, str(tmp_path)).read()


def test_merge_keeps_latest_row_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        VersionedDataset(spark, str(tmp_path)), ["key"], ["time"], max_pending=1
    )
    latest_by_key = {}
    for batch in ([(1, 5), (2, 5)], [(1, 3), (3, 1)], [(2, 6)], [(2, 6), (3, 0)], []):
        table.merge(create_small_dataframe(spark, batch, "key int, time int"))
        latest_by_key |= {
            key: max(time, latest_by_key.get(key, 0)) for key, time in batch
        }
        assert_rows_equal(table.read(), latest_by_key.items())
        assert len(table.folder.current_paths()) <= 2


def test_load_modes(spark, lake):
    first_ts = datetime(2026, 1, 1)
    second_ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    df = create_small_dataframe(spark, [(float("nan"),)], "value double")
    assert lake.load_table("t", df, "fail").columns == ["value", "data_carga"]
    lake.load_table("t", df, file_name="in/a.csv", loaded_at=first_ts)
    spark.sql("DROP TABLE raw.t")
    lake.load_table("t", df, "append", "b.csv", second_ts)
    with pytest.raises(TableExistsError):
        lake.load_table("t", df, "fail")
    with pytest.raises(ValueError, match="Unknown load mode"):
        lake.load_table("t", df, "overwrite")
    assert_rows_equal(
        spark.table("raw.t"), [(None, "a.csv", first_ts), (None, "b.csv", second_ts)]
    )


def test_replacing_table_preserves_catalog_metadata(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path / "São João's 50% lake"))
    lake.publish_table("gold", "numbers", spark.range(3))
    spark.sql("COMMENT ON TABLE gold.numbers IS 'kept'")
    assert lake.publish_table("gold", "numbers", spark.range(1)).count() == 1
    assert spark.catalog.getTable("gold.numbers").description == "kept"
    assert lake.publish_table(
        "gold", "numbers", spark.range(1).toDF("new")
    ).columns == ["new"]


def test_publish_does_not_drop_existing_managed_table(spark, lake):
    spark.range(3).write.saveAsTable("default.theirs")
    with pytest.raises(TableExistsError, match="managed"):
        lake.publish_table("default", "theirs", spark.range(1))
    assert spark.table("default.theirs").count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(1), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def _make_fake_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_interrupted_append_is_applied_exactly_once_on_retry(spark, lake, stop_write):
    lake.publish_table("raw", "numbers", spark.range(1))
    with stop_write("raw.numbers", after=0, completed=True):
        lake.append_to_table("raw", "numbers", spark.range(2), "batch")
    assert lake.scan("raw", "numbers").count() == 1
    for _ in range(2):
        assert (
            lake.append_to_table("raw", "numbers", spark.range(2), "batch").count() == 3
        )


def test_single_bucket_can_be_read_compacted_and_truncated(spark, lake, settings):
    table = BucketedTable(
        lake.folder("state", "numbers", "id bigint"), "id", max_parts=2
    )
    table.touched_by(spark.range(100)).add(spark.range(100), "all")
    settings(BUCKETS_SETTING, "5")
    bucket = table.touched_by(spark.range(1))
    n_bucket_rows = bucket.read().count()
    assert 0 < n_bucket_rows < 20
    for label in ("again", "compacted"):
        bucket.add(spark.range(1), label)
    assert len(bucket.read().inputFiles()) == 1
    bucket.replace(spark.range(0), "emptied")
    assert table.read().count() == 100 - n_bucket_rows
    assert [path.rpartition("-")[2] for path in lake.obsolete_paths()] == [
        "again",
        "compacted",
    ]


def test_lists_scratch_dirs_left_by_other_applications(spark):
    storage.materialize(spark.range(1), "own")
    leftover_dir = Path(spark.conf.get("spark.checkpoint.dir"), "civiclake-earlier")
    leftover_dir.mkdir()
    assert storage.list_leftover_scratch_dirs(spark) == [f"file:{leftover_dir}"]
