"""Change history for alignment percentages, deputy records and party memberships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import quarter_start
from civiclake.functions.quoting import literal
from civiclake.functions.documents import parse_json
from civiclake.functions.text import clean_text
from civiclake.operators.checks import check_unique
from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.joins import join_summary
from civiclake.operators.latest import latest_per_key
from civiclake.operators.sequences import (
    SINGLE_SEGMENT,
    find_hot_keys,
    build_validity_intervals,
    with_previous_row,
)
from civiclake.plans.current import (
    LOAD_ORDER,
    get_valid_quarterly_rows,
    read_chamber_series,
)
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import DEPUTY_CONTRACT
from civiclake.sources.http import RESPONSE_ORDER
from civiclake.sources.lake import Lake
from civiclake.sources.landing import IS_USABLE

_STATUS_SCHEMA = "dados struct<ultimoStatus: struct<siglaPartido: string>>"


def party_sightings(responses: DataFrame) -> DataFrame:
    """Extract the cleaned, nullable ``partido`` from each usable response with a deputy status."""
    status_expr = f"{parse_json('payload', _STATUS_SCHEMA)}.dados.ultimoStatus"
    statuses = with_pushdown_barrier(
        responses.filter(IS_USABLE), status=status_expr
    ).filter("status IS NOT NULL")
    return with_pushdown_barrier(
        statuses, partido=clean_text("status.siglaPartido")
    ).select("deputy_id", "fetched_at", "response_id", "partido")


def find_revisions(alignment: DataFrame) -> DataFrame:
    """Return one row for each change to a radar id's quarterly percentage between loads.

    Each load is deduplicated to its maximum percentage. For non-skewed (id, quarter) keys, a single
    shuffle and sort handles both deduplication and ordering. Hot keys are pre-aggregated and then
    split into segments.
    """
    keys = ["id", "trimestre"]
    order_by = ["data_carga"]
    columns = ["data_carga", "value"]
    percentages = get_valid_quarterly_rows(
        alignment.filter("id IS NOT NULL")
    ).selectExpr(*keys, *order_by, "perc_governismo AS value")
    is_hot_key = find_hot_keys(percentages, keys)
    non_skewed = _max_per_load(percentages.filter(~is_hot_key))
    skewed = (
        percentages.filter(is_hot_key)
        .groupBy(*keys, *order_by)
        .agg(F.expr("max(value) AS value"))
    )
    with_previous = with_previous_row(
        non_skewed, keys, order_by, columns, SINGLE_SEGMENT
    ).unionByName(with_previous_row(skewed, keys, order_by, columns))
    return with_previous.filter("value != previous.value").selectExpr(
        "id",
        "trimestre",
        "data_carga",
        "previous.data_carga AS previous_carga",
        "previous.value AS old_value",
        "value AS new_value",
    )


def _max_per_load(percentages: DataFrame) -> DataFrame:
    """Keep the maximum value per id, quarter and load.

    Unlike ``groupBy``, the window leaves rows partitioned by id and quarter, sorted by load time.
    """
    over_clause = "OVER (PARTITION BY id, trimestre ORDER BY data_carga, value)"
    is_superseded = f"lead(value) {over_clause} IS NOT NULL AND lead(data_carga) {over_clause} <=> data_carga"
    flagged = percentages.withColumn("is_beaten", F.expr(is_superseded))
    return flagged.filter("NOT is_beaten").drop("is_beaten")


def alignment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision that a later load made to a deputy's quarterly percentage."""
    return find_revisions(read_input(spark, data_dir, "alignment_raw"))


def deputy_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each deputy field that changed between consecutive loads."""
    deputies = read_input(spark, data_dir, "deputies_raw")
    fields = [name for name in DEPUTY_CONTRACT.names if name != "id"]
    # Most deputies were loaded only once, so filter them out to avoid sorting their wide rows.
    duplicate_ids = check_unique(deputies, "id")
    versions = join_summary(deputies, duplicate_ids, "id", "left_semi").distinct()
    with_previous = with_previous_row(versions, ["id"], LOAD_ORDER, fields).filter(
        "previous IS NOT NULL"
    )
    stack_args = ", ".join(
        f"{literal(name)}, string(previous.{name}), string({name})" for name in fields
    )
    unpivot_expr = (
        f"stack({len(fields)}, {stack_args}) AS (column_name, old_value, new_value)"
    )
    return with_previous.selectExpr("id", *LOAD_ORDER, unpivot_expr).filter(
        "NOT old_value <=> new_value"
    )


def party_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish each deputy's party memberships with their validity intervals (SCD Type 2)."""
    observations = latest_per_key(
        party_sightings(read_input(spark, data_dir, "deputy_responses")),
        keys=["deputy_id", "fetched_at"],
        order=["response_id"],
    )
    history = build_validity_intervals(
        observations, "deputy_id", "fetched_at", "partido"
    )
    return Lake.at(spark, lake_dir).publish_table(
        "silver", "party_history", history.withColumnRenamed("n_rows", "n_sightings")
    )


def alignment_with_party_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly alignment with the deputy's last observed party as of each quarter's end."""
    observations = party_sightings(
        read_input(spark, data_dir, "deputy_responses")
    ).selectExpr(
        "deputy_id AS id",
        f"{quarter_start('date(fetched_at)')} AS trimestre",
        "partido",
        *RESPONSE_ORDER,
    )
    # Only a quarter's last observation matters, so the union has at most two rows per deputy
    # and quarter.
    latest_observations = latest_per_key(
        observations, ["id", "trimestre"], RESPONSE_ORDER
    ).selectExpr(
        "id", "trimestre", "struct(partido, fetched_at AS seen_at) AS sighting"
    )
    timeline = read_chamber_series(spark, data_dir).unionByName(
        latest_observations, allowMissingColumns=True
    )
    forward_fill_expr = (
        "last(sighting) IGNORE NULLS OVER (PARTITION BY id ORDER BY trimestre)"
    )
    return (
        timeline.withColumn("sighting", F.expr(forward_fill_expr))
        .filter("perc_governismo_trimestre IS NOT NULL")
        .select("id", "trimestre", "perc_governismo_trimestre", "sighting.*")
    )


def party_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quarter-over-quarter change in alignment when deputies switch parties."""
    quarter_struct = "struct(trimestre, partido, perc_governismo_trimestre AS value)"
    switches = (
        alignment_with_party_at_the_time(spark, data_dir)
        .selectExpr(
            "id",
            f"lag({quarter_struct}) OVER (PARTITION BY id ORDER BY trimestre) AS earlier",
            f"{quarter_struct} AS later",
        )
        .filter("later.trimestre = add_months(earlier.trimestre, 3)")
        .filter("later.partido != earlier.partido")
    )
    return switches.groupBy(
        F.expr("earlier.partido AS from_party"), F.expr("later.partido AS to_party")
    ).agg(
        F.expr("count(*) AS n_switches"),
        F.expr("count(DISTINCT id) AS n_deputies"),
        F.expr("avg(earlier.value) AS mean_before"),
        F.expr("avg(later.value) AS mean_after"),
        F.expr("count_if(later.value > earlier.value) AS n_rises"),
    )
