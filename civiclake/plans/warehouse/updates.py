"""Incremental warehouse updates: propagate new responses to gold and roll back invalid loads.

Both jobs persist their starting state before changing anything, and label every write to make it
idempotent. When restarted, they resume the interrupted run and report the same changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.current import (
    NAME_COLUMN_MAP,
    PARTY_COLUMN_MAP,
    STATE_COLUMN_MAP,
    build_chamber_series,
    get_latest_deputies,
    create_latest_values_table,
    build_radar_series,
)
from civiclake.plans.ingestion.alignment import AlignmentLoader
from civiclake.plans.ingestion.apis import REPLAY_LOAD_TIME, Apis, LoggedApis
from civiclake.plans.inputs import read_input
from civiclake.plans.runs import Run
from civiclake.plans.warehouse.build import (
    build_models,
    build_current_alignment,
    register_sources,
)
from civiclake.plans.warehouse.merges import (
    merge_fetched_deputies,
    get_or_init_raw_table,
)
from civiclake.plans.warehouse.models import SOURCES
from civiclake.session import run_concurrently
from civiclake.sources.lake import Lake

_MERGE_KEY = ["id", "trimestre"]
_LOAD_KEY = ["arquivo_origem", "data_carga"]
_TRACKED_COLUMNS = (
    *NAME_COLUMN_MAP,
    *PARTY_COLUMN_MAP,
    *STATE_COLUMN_MAP,
    "perc_governismo_trimestre",
)


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    apis: Apis | None = None,
    loaded_at: datetime = REPLAY_LOAD_TIME,
) -> DataFrame:
    """Propagate new deputies and alignment documents to gold, and publish the changes.

    The result, also stored as ``gold.alignment_changes``, has one row per deputy and quarter
    inserted or updated in ``gold.gold_alignment_current``, ignoring changes to the load time alone.
    ``data_dir`` supplies the id table, any raw table missing from the lake and, by default, the
    responses.
    """
    lake = Lake.at(spark, lake_dir, private=True)
    apis = apis or LoggedApis(spark, data_dir, lake)
    run = Run.next_of(lake, "update")
    label, loaded_at = run.run_id, run.load_time(loaded_at)
    loader = AlignmentLoader(lake)

    def read_raw_tables() -> dict[str, DataFrame]:
        return {name: lake.scan("raw", name) for name in SOURCES}

    def merge_deputies() -> None:
        merge_fetched_deputies(
            lake, apis, read_input(spark, data_dir, "deputy_ids"), loaded_at
        )

    def append_alignment() -> None:
        landing_dataset = lake.folder("landing", "alignment_arrivals")
        if not landing_dataset.find(label):
            landing_dataset.replace(
                loader.unseen(apis.alignment_versions(), whole_log=True), label
            )
        loader.append(landing_dataset.read(), label)

    for name in SOURCES:
        get_or_init_raw_table(lake, data_dir, name)
    snapshot = lake.folder("audit", "alignment_before_update")
    is_resumed = snapshot.find(label) is not None
    snapshot.replace(_build_snapshot(**read_raw_tables()), label)
    run_concurrently(
        spark,
        lambda: run.stage("deputies", merge_deputies),
        lambda: run.stage("alignment", append_alignment),
    )
    register_sources(lake, lake.root)
    build_models(lake, label=label)
    inputs = read_raw_tables()
    # A resumed run recomputes in full: other jobs may have changed the raw tables since its snapshot.
    if not is_resumed:
        inputs |= {"alignment_raw": loader.appended(label), "earlier": snapshot.read()}
    after = lake.publish_table(
        "gold", "gold_alignment_current", build_current_alignment(**inputs), label
    )
    changes_df = lake.publish_table(
        "gold", "alignment_changes", _compute_changes(snapshot.read(), after), label
    )
    run.finish()
    return changes_df


def withdraw_loads(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Roll back loads from the raw alignment table and restore the percentages they overwrote.

    ``loads`` identifies them by ``arquivo_origem`` and ``data_carga``, and defaults to those with an
    out-of-range percentage. Their rows are moved to ``quarantine/withdrawn_alignment``. The result
    has one row per radar id and quarter whose latest percentage was ``restored`` or ``removed``.
    """
    lake = Lake.at(spark, lake_dir, private=True)
    run = Run.next_of(lake, "withdrawal")
    label = run.run_id
    raw_df = get_or_init_raw_table(lake, data_dir, "alignment_raw")
    latest_table = create_latest_values_table(lake.folder("silver", "alignment_newest"))
    latest_table.merge(build_radar_series(raw_df), f"{label}.before")

    audit_log = lake.folder("audit", "withdrawn_loads")
    load_keys_df = (
        (find_invalid_loads(raw_df) if loads is None else loads)
        .select(*_LOAD_KEY)
        .distinct()
    )
    load_keys_df = audit_log.read([audit_log.append(load_keys_df, label)])
    quarantine = lake.folder("quarantine", "withdrawn_alignment")
    withdrawn_df = raw_df.join(load_keys_df, _LOAD_KEY, "left_semi").select(
        *raw_df.columns
    )
    withdrawn_df = quarantine.read([quarantine.append(withdrawn_df, label)])
    retained_df = raw_df.join(load_keys_df, _LOAD_KEY, "left_anti").select(
        *raw_df.columns
    )

    report = lake.folder("audit", "alignment_corrections")
    corrections_df = report.read(
        [
            report.append(
                _compute_corrections(latest_table.read(), withdrawn_df, retained_df),
                label,
            )
        ]
    )
    if not withdrawn_df.isEmpty():
        lake.publish_table("raw", "alignment_raw", retained_df, label)
        restored_df = corrections_df.filter("action = 'restored'").select(
            *_MERGE_KEY, "new_perc", "new_carga"
        )
        latest_table.folder.replace(
            latest_table.read()
            .join(corrections_df, _MERGE_KEY, "left_anti")
            .union(restored_df),
            label,
        )
    run.finish()
    return corrections_df


def find_invalid_loads(alignment_df: DataFrame) -> DataFrame:
    """Return the keys of loads with a percentage below 0 or above 100, ignoring NaN."""
    out_of_range = (
        "perc_governismo < 0 OR perc_governismo > 100 AND NOT isnan(perc_governismo)"
    )
    return alignment_df.filter(out_of_range).select(*_LOAD_KEY).distinct()


def _build_snapshot(
    deputies_raw: DataFrame, crosswalk_raw: DataFrame, alignment_raw: DataFrame
) -> DataFrame:
    """Return the rows of ``build_current_alignment``, plus unmatched rows flagged ``lacks_deputy``.

    The update may insert a missing deputy, whose earlier quarters must then be published too.
    """
    deputies_df = get_latest_deputies(
        deputies_raw, **NAME_COLUMN_MAP | PARTY_COLUMN_MAP | STATE_COLUMN_MAP
    )
    joined_df = build_chamber_series(alignment_raw, crosswalk_raw).join(
        deputies_df.selectExpr("*", "false AS lacks_deputy"), "id", "left"
    )
    return joined_df.fillna({"lacks_deputy": True})


def _compute_changes(snapshot: DataFrame, after: DataFrame) -> DataFrame:
    before = snapshot.filter("lacks_deputy IS NOT TRUE")
    tracked_struct = f"struct({', '.join(_TRACKED_COLUMNS)})"
    return (
        after.join(
            before.selectExpr(*_MERGE_KEY, f"{tracked_struct} AS old"),
            _MERGE_KEY,
            "left",
        )
        .filter(f"NOT old <=> {tracked_struct}")
        .selectExpr(
            *_MERGE_KEY,
            "if(old IS NULL, 'inserted', 'updated') AS change_type",
            *_TRACKED_COLUMNS,
            "data_carga",
            *(f"old.{name} AS old_{name}" for name in _TRACKED_COLUMNS),
        )
    )


def _compute_corrections(
    latest_df: DataFrame, withdrawn_df: DataFrame, retained_df: DataFrame
) -> DataFrame:
    """Return corrections to the latest percentages, checking only those set by a withdrawn row."""
    affected_df = latest_df.join(
        build_radar_series(withdrawn_df), latest_df.columns, "left_semi"
    )
    recomputed_df = build_radar_series(retained_df).toDF(
        *_MERGE_KEY, "new_perc", "new_carga"
    )
    return (
        affected_df.toDF(*_MERGE_KEY, "old_perc", "old_carga")
        .join(recomputed_df, _MERGE_KEY, "left")
        .filter("NOT (old_perc <=> new_perc AND old_carga <=> new_carga)")
        .selectExpr(
            *_MERGE_KEY,
            "if(new_carga IS NULL, 'removed', 'restored') AS action",
            *("old_perc", "old_carga", "new_perc", "new_carga"),
        )
    )
