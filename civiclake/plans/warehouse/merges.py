"""Upsert new loads into tables that hold one current row per key."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.latest import latest_per_key
from civiclake.plans.current import (
    LOAD_ORDER,
    create_latest_values_table,
    build_radar_series,
)
from civiclake.plans.ingestion.apis import REPLAY_LOAD_TIME, Apis, LoggedApis
from civiclake.plans.ingestion.deputies import to_raw_rows, fresh_records
from civiclake.plans.inputs import read_input
from civiclake.sources.http import RESPONSE_ORDER
from civiclake.sources.lake import Lake
from civiclake.storage import materialize

Period = tuple[str | None, str | None]

# Load-time ranges [start, end) in merge order: the history first, then the recent loads so that
# the table is usable early, then a backfill of the loads in between.
MERGE_PERIODS: tuple[Period, ...] = (
    (None, "2025-01-01"),
    ("2025-07-01", None),
    ("2025-01-01", "2025-07-01"),
)


def merge_deputies(
    existing_df: DataFrame, records_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert fetched records and return one row per id, with a ``merge_action`` column.

    A record overwrites all columns of an existing row, but only if it was fetched after that row
    was loaded.
    """
    incoming_df = latest_per_key(
        to_raw_rows(records_df, loaded_at, *RESPONSE_ORDER), ["id"], RESPONSE_ORDER
    )
    row_struct = f"struct({', '.join(incoming_df.drop(*RESPONSE_ORDER).columns)})"
    joined_df = existing_df.selectExpr("id", f"{row_struct} AS old").join(
        incoming_df.selectExpr("id", "fetched_at", f"{row_struct} AS new"), "id", "full"
    )
    actions_df = joined_df.selectExpr(
        "old",
        "new",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN fetched_at > old.data_carga THEN 'replaced'
                ELSE 'kept' END AS merge_action""",
    )
    merged_df = actions_df.selectExpr(
        "if(merge_action = 'kept', old, new) AS row", "merge_action"
    )
    return merged_df.select("row.*", "merge_action")


def get_or_init_raw_table(lake: Lake, data_dir: str, name: str) -> DataFrame:
    """Return a raw table from the lake, initializing it from ``data_dir`` if it does not exist."""
    if lake.has_table("raw", name):
        return lake.reopen_table("raw", name)
    return lake.publish_table("raw", name, read_input(lake.spark, data_dir, name))


def merge_fetched_deputies(
    lake: Lake, apis: Apis, ids: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Merge the ids' fresh records into ``raw.deputies_raw``; returns it with ``merge_action``."""
    existing_df = lake.scan("raw", "deputies_raw").filter("id IS NOT NULL")
    with fresh_records(lake, apis, ids) as records_df:
        merged_df = merge_deputies(
            latest_per_key(existing_df, ["id"], LOAD_ORDER), records_df, loaded_at
        )
        merged_df = materialize(merged_df, "merged-deputies")
    lake.publish_table("raw", "deputies_raw", merged_df.drop("merge_action"))
    return merged_df


def upsert_deputies(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    apis: Apis | None = None,
    loaded_at: datetime = REPLAY_LOAD_TIME,
) -> DataFrame:
    """Upsert newly ingested deputies into the raw deputy table, leaving one current row per id.

    The models read from this table. By default, responses are replayed from the log in ``data_dir``.
    """
    lake = Lake.at(spark, lake_dir)
    ids = read_input(spark, data_dir, "deputy_ids")
    get_or_init_raw_table(lake, data_dir, "deputies_raw")
    return merge_fetched_deputies(
        lake, apis or LoggedApis(spark, data_dir, lake), ids, loaded_at
    )


def merge_alignment_loads(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
    periods: Sequence[Period] = MERGE_PERIODS,
) -> DataFrame:
    """Merge loads one period at a time, keeping the latest percentage per radar id and quarter.

    A late-arriving load never overwrites a newer one. Pass the ``run_id`` of an interrupted run
    to resume from its unfinished period.
    """
    run_id = run_id or uuid.uuid4().hex
    alignment_df = read_input(spark, data_dir, "alignment_raw")
    latest_table = create_latest_values_table(
        Lake.at(spark, lake_dir).folder("silver", "alignment_newest")
    )
    for period_index, (start, end) in enumerate(periods):
        period_df = (
            alignment_df.filter(alignment_df.data_carga >= start)
            if start
            else alignment_df
        )
        period_df = period_df.filter(period_df.data_carga < end) if end else period_df
        latest_table.merge(
            build_radar_series(period_df), label=f"{run_id}.{period_index}"
        )
    return latest_table.read()
