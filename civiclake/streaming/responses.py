"""Streaming ingestion and monitoring of API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.contracts import IS_VALID
from civiclake.operators.latest import latest_per_key
from civiclake.operators.reshape import union_all
from civiclake.plans.ingestion import deputies
from civiclake.plans.ingestion.alignment import AlignmentLoader
from civiclake.plans.ingestion.apis import DEPUTY_LANDING
from civiclake.plans.schemas import DEPUTY_CONTRACT
from civiclake.session import run_concurrently
from civiclake.sources.buckets import BucketedTable
from civiclake.sources.http import IS_SUCCESS, RESPONSE_ORDER
from civiclake.sources.lake import Lake
from civiclake.sources.landing import filter_usable_responses
from civiclake.sources.versions import KeyedTable
from civiclake.streaming.runner import (
    process_available_batches,
    computed,
    deduplicate_stream,
    read_stream,
)

_CURRENT_DEPUTY_SCHEMA = f"deputy_id bigint, response_id bigint, fetched_at timestamp_ntz, {DEPUTY_CONTRACT.ddl}"
_SOURCES = ("roster", "deputy", "alignment")
_TOO_MANY_REQUESTS = 429


def stream_current_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each deputy's latest valid record; invalid or stale responses never overwrite it."""
    lake = Lake.at(spark, lake_dir)
    current_dataset = lake.folder("silver", "current_deputies", _CURRENT_DEPUTY_SCHEMA)
    current_table = KeyedTable(current_dataset, ["deputy_id"], RESPONSE_ORDER)
    quarantine_table = lake.folder("quarantine", "streamed_deputy_documents")
    quarantined_ids_table = lake.folder(
        "state", "quarantined_responses", "response_id bigint"
    )

    def write_batch(documents_df: DataFrame, label: str) -> None:
        with computed(deputies.validate_documents(documents_df)) as validated_df:
            rejected_df = deputies.get_rejected_documents(validated_df).distinct()
            id_buckets = BucketedTable(quarantined_ids_table, "response_id").touched_by(
                rejected_df
            )
            newly_rejected_df = rejected_df.join(
                id_buckets.read(), "response_id", "left_anti"
            )
            latest_df = latest_per_key(
                validated_df.filter(IS_VALID), ["deputy_id"], RESPONSE_ORDER
            )
            accepted_df = deputies.get_accepted_records(latest_df).drop("file_name")
            quarantine_version, _ = run_concurrently(
                spark,
                lambda: quarantine_table.append(newly_rejected_df, label),
                lambda: current_table.merge(accepted_df, label),
            )
            # Reusing ``newly_rejected_df`` would repeat its shuffle and rescan the quarantined ids.
            id_buckets.add(
                quarantine_table.read([quarantine_version]).select("response_id"), label
            )

    responses_df = read_stream(lake, data_dir, "deputy_responses")
    process_available_batches(
        lake,
        "current_deputies",
        DEPUTY_LANDING.usable_documents(responses_df),
        write_batch,
    )
    return current_table.read()


def stream_ingest_alignment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append each fully valid alignment document to the raw table exactly once.

    Downstream models read that table. Returns the appended rows, identified by response.
    """
    lake = Lake.at(spark, lake_dir)
    loader = AlignmentLoader(lake)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        loader.append(filter_usable_responses(loader.unseen(batch_df), "pagina"), label)

    responses_df = read_stream(lake, data_dir, "alignment_responses").filter(IS_SUCCESS)
    process_available_batches(lake, "ingest_alignment", responses_df, write_batch)
    return loader.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count successes, timeouts, throttled requests and errors per source and fetch date."""
    lake = Lake.at(spark, lake_dir)

    def read_fetch_log(source: str) -> DataFrame:
        return read_stream(lake, data_dir, f"{source}_responses").selectExpr(
            f"'{source}' AS source_name",
            "response_id",
            "date(fetched_at) AS fetch_day",
            "http_status",
        )

    log_dfs = run_concurrently(
        spark, *(partial(read_fetch_log, source) for source in _SOURCES)
    )
    counts_df = (
        deduplicate_stream(union_all(*log_dfs), ["source_name", "response_id"])
        .groupBy("source_name", "fetch_day")
        .agg(
            F.expr("count(*) AS n_responses"),
            F.expr(f"count_if({IS_SUCCESS}) AS n_ok"),
            F.expr("count_if(http_status IS NULL) AS n_timeouts"),
            F.expr(f"count_if(http_status = {_TOO_MANY_REQUESTS}) AS n_throttled"),
        )
        .selectExpr("*", "n_responses - n_ok - n_timeouts - n_throttled AS n_errors")
    )
    health_table = lake.folder("audit", "fetch_health", counts_df.schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with computed(batch_df) as all_counts_df:
            health_table.replace(all_counts_df, label)

    process_available_batches(
        lake, "fetch_health", counts_df, write_batch, output_mode="complete"
    )
    return health_table.read()
