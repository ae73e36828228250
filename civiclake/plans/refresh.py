"""End-to-end refresh, from API responses to the gold views, as one resumable job."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.ingestion.alignment import load_alignment
from civiclake.plans.ingestion.apis import REPLAY_LOAD_TIME, Apis, LoggedApis
from civiclake.plans.ingestion.deputies import load_deputies
from civiclake.plans.ingestion.roster import load_roster
from civiclake.plans.inputs import (
    FETCH_LOGS,
    resolve_input_path,
    register_input_location,
    read_input,
)
from civiclake.plans.runs import Run
from civiclake.plans.warehouse.build import (
    build_models,
    register_sources,
    run_warehouse_tests,
)
from civiclake.session import run_concurrently
from civiclake.sources.lake import Lake


def run_refresh(
    run: Run, api_client: Apis, crosswalk_dir: str, loaded_at: datetime
) -> DataFrame:
    """Ingest both sources, rebuild and test the warehouse, and return quarterly alignment.

    Restarting an interrupted run resumes its unfinished stages. Data test failures are stored
    in ``audit/warehouse_tests`` and do not fail the run.
    """
    lake = run.lake
    loaded_at = run.load_time(loaded_at)
    if isinstance(api_client, LoggedApis):
        for log_name in FETCH_LOGS:
            register_input_location(
                lake,
                log_name,
                resolve_input_path(lake.spark, api_client.data_dir, log_name),
            )

    def load_roster_deputies() -> None:
        load_deputies(
            lake, api_client, read_input(lake.spark, lake.root, "deputy_ids"), loaded_at
        )

    def ingest_chamber() -> None:
        run.stage("roster", lambda: load_roster(lake, api_client))
        run.stage("deputies", load_roster_deputies)

    def ingest_tracker() -> None:
        run.stage("alignment", lambda: load_alignment(lake, api_client, loaded_at))

    run_concurrently(lake.spark, ingest_chamber, ingest_tracker)

    # A new session may have an empty catalog, so always re-register tables and views. The label
    # is an idempotency key: silver tables that this run has already written are not recomputed.
    register_sources(lake, lake.root, ["deputies_raw", "alignment_raw"])
    register_sources(lake, crosswalk_dir, ["crosswalk_raw"])
    build_models(lake, label=run.run_id)

    results_folder = lake.folder("audit", "warehouse_tests")
    run.stage("tests", lambda: results_folder.replace(run_warehouse_tests(lake)))
    return lake.scan("gold", "gold_alignment_quarterly")


def refresh_sources_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full refresh by replaying logged responses; pass ``run_id`` to resume a run."""
    run = Run(Lake.at(spark, lake_dir), run_id or uuid.uuid4().hex)
    return run_refresh(
        run, LoggedApis(spark, data_dir, run.lake), data_dir, REPLAY_LOAD_TIME
    )
