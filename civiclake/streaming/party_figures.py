"""Streaming party metrics, updated incrementally and corrected for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.joins import join_crosswalk, join_summary
from civiclake.operators.latest import latest_per_key
from civiclake.operators.sequences import with_previous_row
from civiclake.plans.analytics.history import party_sightings
from civiclake.plans.current import (
    PARTY_COLUMN_MAP,
    get_distinct_id_mappings,
    get_latest_deputies,
    newest_values,
    build_radar_series,
)
from civiclake.plans.inputs import read_input
from civiclake.sources.buckets import BucketedTable
from civiclake.sources.http import RESPONSE_ORDER
from civiclake.sources.lake import Lake
from civiclake.storage import materialize
from civiclake.streaming.runner import process_available_batches, read_stream

_ALIGNMENT_VALUE_SCHEMA = (
    "id bigint, trimestre date, perc_governismo_trimestre int, data_carga timestamp_ntz"
)
_PARTY_OBSERVATION_SCHEMA = (
    "deputy_id bigint, fetched_at timestamp_ntz, response_id bigint, partido string"
)
_PARTY_QUARTER_SCHEMA = (
    "partido_atual string, trimestre date, n_deputies bigint, sum_perc bigint, mean_perc double,"
    " last_carga timestamp_ntz"
)
_PARTY_SWITCH_SCHEMA = (
    "response_id bigint, deputy_id bigint, fetched_at timestamp_ntz, from_party string,"
    " to_party string"
)


def update_party_totals(
    totals_df: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return updated party totals, with incoming values superseding older existing ones."""
    previous_df = newest_values(
        existing_df.join(incoming_df, ["id", "trimestre"], "left_semi")
    )
    value_expr = "struct(data_carga, perc_governismo_trimestre AS value)"
    deltas_df = (
        incoming_df.selectExpr(
            "id", "trimestre", "partido_atual", f"{value_expr} AS new"
        )
        .join(
            previous_df.selectExpr("id", "trimestre", f"{value_expr} AS old"),
            ["id", "trimestre"],
            "left",
        )
        .filter("old IS NULL OR new > old")
        .selectExpr(
            "partido_atual",
            "trimestre",
            "bigint(old IS NULL) AS n_deputies",
            "bigint(new.value - coalesce(old.value, 0)) AS sum_perc",
            "new.data_carga AS last_carga",
        )
    )
    return (
        totals_df.drop("mean_perc")
        .unionByName(deltas_df)
        .groupBy("partido_atual", "trimestre")
        .agg(
            F.expr("sum(n_deputies) AS n_deputies"),
            F.expr("sum(sum_perc) AS sum_perc"),
            F.expr("sum(sum_perc) / sum(n_deputies) AS mean_perc"),
            F.expr("max(last_carga) AS last_carga"),
        )
    )


def stream_party_alignment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update each party's quarterly alignment as loads add or revise values.

    Each micro-batch reads only the state buckets for its deputies and applies deltas to the totals.
    Deputies stay attributed to the party they had when the stream first saw them, because a delta
    must be applied to the same total as the value it revises.
    """
    lake = Lake.at(spark, lake_dir)
    id_mappings_df = materialize(
        get_distinct_id_mappings(read_input(spark, data_dir, "crosswalk_raw")), "links"
    )
    deputies_df = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"), **PARTY_COLUMN_MAP
    )
    parties_table = lake.folder("silver", "streamed_parties", deputies_df.schema)
    parties_table.append(deputies_df.join(parties_table.read(), "id", "left_anti"))
    state_table = BucketedTable(
        lake.folder("state", "streamed_alignment", _ALIGNMENT_VALUE_SCHEMA), "id"
    )
    totals_table = lake.folder("gold", "party_alignment", _PARTY_QUARTER_SCHEMA)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        mapped_df = join_crosswalk(
            build_radar_series(batch_df), id_mappings_df, "id", "radar_id", "chamber_id"
        )
        incoming_df = materialize(
            newest_values(mapped_df).join(parties_table.read(), "id"), "arrived-values"
        )
        state_buckets = state_table.touched_by(incoming_df)
        # Write totals before state: until they are committed, a replay needs the previous values.
        updated_totals_df = update_party_totals(
            totals_table.read(), state_buckets.read(), incoming_df
        )
        lake.publish_table("gold", "party_alignment", updated_totals_df, label)
        state_buckets.add(
            incoming_df.drop("partido_atual"), label, compact=newest_values
        )

    process_available_batches(
        lake,
        "party_alignment",
        read_stream(lake, data_dir, "alignment_raw"),
        write_batch,
    )
    return totals_table.read().drop("sum_perc")


def update_party_switches(
    switches_df: DataFrame, observations_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return updated party switches; ``observations_df`` must already include ``incoming_df``.

    Each deputy's history is recomputed only from their earliest incoming observation onward.
    """
    start_times_df = incoming_df.groupBy("deputy_id").agg(
        F.expr("min(fetched_at) AS since")
    )
    # Earlier observations all share the null slot, so only the latest is kept, as the baseline.
    slotted_df = join_summary(observations_df, start_times_df, "deputy_id").selectExpr(
        "* EXCEPT (since)", "if(fetched_at >= since, response_id, NULL) AS slot"
    )
    recent_df = latest_per_key(slotted_df, ["deputy_id", "slot"], RESPONSE_ORDER)
    lagged_df = with_previous_row(recent_df, ["deputy_id"], RESPONSE_ORDER, ["partido"])
    recomputed_df = lagged_df.filter("partido != previous.partido").selectExpr(
        "response_id",
        "deputy_id",
        "fetched_at",
        "previous.partido AS from_party",
        "partido AS to_party",
    )
    existing_df = join_summary(switches_df, start_times_df, "deputy_id", "left")
    return recomputed_df.unionByName(
        existing_df.filter("since IS NULL OR fetched_at < since").drop("since")
    )


def stream_party_switches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally track party switches; a late response may insert, update or delete some.

    Each micro-batch reads and rewrites only the observation and switch buckets for its deputies.
    After all available input is processed, the result is published as ``gold.party_switches``.
    """
    lake = Lake.at(spark, lake_dir)
    observations_table = BucketedTable(
        lake.folder("state", "party_sightings", _PARTY_OBSERVATION_SCHEMA), "deputy_id"
    )
    switches_table = BucketedTable(
        lake.folder("state", "party_switches", _PARTY_SWITCH_SCHEMA), "deputy_id"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(batch_df.distinct(), "arrived-sightings")
        observation_buckets = observations_table.touched_by(incoming_df)
        switch_buckets = switches_table.touched_by(incoming_df)
        observation_buckets.add(incoming_df, label)
        switch_buckets.replace(
            update_party_switches(
                switch_buckets.read(), observation_buckets.read(), incoming_df
            ),
            label,
        )

    stream_df = party_sightings(read_stream(lake, data_dir, "deputy_responses")).filter(
        "partido != ''"
    )
    process_available_batches(lake, "party_switches", stream_df, write_batch)
    return lake.publish_table("gold", "party_switches", switches_table.read())
