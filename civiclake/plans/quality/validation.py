"""Contract validation, data tests and profiling for the staged and raw tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators import profiling
from civiclake.operators.checks import check_not_null, check_unique
from civiclake.operators.contracts import (
    coerce_types,
    count_failures,
    apply_quality_gate,
    validate,
)
from civiclake.operators.reshape import union_all
from civiclake.plans.current import get_valid_quarterly_rows
from civiclake.plans.inputs import read_input_with_inferred_schema, read_input
from civiclake.plans.schemas import ALIGNMENT_CONTRACT, DEPUTY_CONTRACT
from civiclake.plans.warehouse.models import SOURCES
from civiclake.session import cached, run_concurrently, create_small_dataframe
from civiclake.sources.lake import Lake

TABLE_CONTRACTS = {
    "deputies_staged": DEPUTY_CONTRACT,
    "alignment_raw": ALIGNMENT_CONTRACT,
}

_CONTRACT_FIELD_SCHEMA = (
    "column_name string, data_type string, nullable boolean, min_value double, max_value double,"
    " min_time string, max_time string"
)


def infer_contract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Infer a contract from the staged records and save it in the lake's ``contracts`` folder."""
    staged = read_input_with_inferred_schema(spark, data_dir, "deputies_staged").drop(
        "file_name"
    )
    contract = profiling.infer_contract(staged)
    path = Lake.at(spark, lake_dir).path("contracts", "deputies_staged.json")
    storage.write_text(spark, path, contract.to_json())
    fields = create_small_dataframe(
        spark, map(astuple, contract.fields), _CONTRACT_FIELD_SCHEMA
    )
    # Staged columns are all strings, so they have no time bounds.
    return fields.drop("min_time", "max_time")


def coerce_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged records to their declared types, listing the columns that failed to cast."""
    return coerce_types(
        read_input_with_inferred_schema(spark, data_dir, "deputies_staged"),
        DEPUTY_CONTRACT,
    )


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each check in the deputy and alignment contracts."""
    reports = (
        count_failures(
            read_input_with_inferred_schema(spark, data_dir, table), contract
        ).select(F.lit(table).alias("table_name"), "*")
        for table, contract in TABLE_CONTRACTS.items()
    )
    return union_all(*reports)


def validation_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load valid staged files, quarantine all rows of invalid ones, and report on each file."""
    lake = Lake.at(spark, lake_dir)
    staged = read_input_with_inferred_schema(spark, data_dir, "deputies_staged")
    # Casting turns invalid values into null, so keep the original row for the quarantine.
    validated = validate(staged.selectExpr("*", "struct(*) AS staged"), DEPUTY_CONTRACT)
    with cached(validated):
        accepted, rejected, failed_files = apply_quality_gate(validated, "file_name")
        quarantined = rejected.select("staged.*", "reasons", "batch_reasons")
        run_concurrently(
            spark,
            lambda: lake.publish_table(
                "raw", "deputies_validated", accepted.drop("staged")
            ),
            lambda: lake.folder("quarantine", "deputies_staged").replace(quarantined),
        )
    file_row_counts = staged.groupBy("file_name").agg(F.expr("count(*) AS n_rows"))
    return file_row_counts.join(failed_files, "file_name", "left").selectExpr(
        "file_name",
        "n_rows",
        "coalesce(n_bad_rows, 0) AS n_bad_rows",
        "concat_ws(',', array_distinct(batch_reasons.column_name)) AS failed_columns",
        "batch_reasons IS NULL AS accepted",
    )


def crosswalk_rows_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk rows with a null radar id or chamber id, once per null column."""
    crosswalk = read_input(spark, data_dir, "crosswalk_raw")
    return check_not_null(crosswalk, "id_parlamentar_voz", "id_parlamentar")


def repeated_deputy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chamber ids that are duplicated in the raw deputies table."""
    return check_unique(read_input(spark, data_dir, "deputies_raw"), "id")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw table column: missing values, bounds and approximate distinct count."""
    profiles = (
        profiling.profile_columns(
            read_input_with_inferred_schema(spark, data_dir, table)
        ).select(F.lit(table).alias("table_name"), "*")
        for table in SOURCES
    )
    return union_all(*profiles)


def approx_alignment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate alignment quantiles and distinct deputy counts per quarter and load month."""
    quarterly_rows = get_valid_quarterly_rows(
        read_input(spark, data_dir, "alignment_raw")
    )
    approx_stats = quarterly_rows.groupBy(
        "trimestre", F.expr("trunc(date(data_carga), 'month') AS load_month")
    ).agg(
        F.expr("count(*) AS n_values"),
        F.expr(
            "percentile_approx(perc_governismo, array(0.1, 0.5, 0.9), 1000) AS deciles"
        ),
        F.expr("hll_sketch_estimate(hll_sketch_agg(id, 14)) AS approx_deputies"),
    )
    return approx_stats.selectExpr(
        "trimestre",
        "load_month",
        "n_values",
        "deciles[0] AS p10",
        "deciles[1] AS p50",
        "deciles[2] AS p90",
        "approx_deputies",
    )
