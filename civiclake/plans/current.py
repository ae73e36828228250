"""Current-state views over append-only raw tables with late-arriving and duplicate loads.

The tracker identifies deputies by radar id and the chamber by chamber id. The two are unrelated,
and only the crosswalk links them. Every function here deduplicates its input before joining, so
frequently reloaded deputies do not skew the joins.
"""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.dates import parse_date, quarter_start
from civiclake.functions.numbers import round_to_int
from civiclake.operators.columns import with_pushdown_barrier, alias_expressions
from civiclake.operators.joins import join_crosswalk, join_dimension, join_summary
from civiclake.operators.latest import latest_per_key, latest_percentage
from civiclake.plans.inputs import read_input
from civiclake.sources.versions import KeyedTable, VersionedDataset

# Sort order for deduplicating a deputy's raw rows; the row that sorts last is the latest.
LOAD_ORDER = ("data_carga", "arquivo_origem")

NAME_COLUMN_MAP = {"nome_eleitoral_atual": "ultimostatus_nomeeleitoral"}
PARTY_COLUMN_MAP = {"partido_atual": "ultimostatus_siglapartido"}
STATE_COLUMN_MAP = {"uf_atual": "ultimostatus_siglauf"}


def get_latest_deputies(deputies: DataFrame, **columns: str) -> DataFrame:
    """Return each chamber ``id`` with the given expressions evaluated on its latest raw row."""
    projected = deputies.filter("id IS NOT NULL").selectExpr(
        "id", *alias_expressions(columns), *LOAD_ORDER
    )
    return latest_per_key(projected, ["id"], LOAD_ORDER).drop(*LOAD_ORDER)


def get_distinct_id_mappings(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct non-null (``radar_id``, ``chamber_id``) pairs in the crosswalk."""
    id_mappings = crosswalk.selectExpr(
        "id_parlamentar_voz AS radar_id", "id_parlamentar AS chamber_id"
    )
    return id_mappings.filter(
        "radar_id IS NOT NULL AND chamber_id IS NOT NULL"
    ).distinct()


def get_valid_quarterly_rows(alignment: DataFrame) -> DataFrame:
    """Return the raw rows with a valid date and a percentage from 0 to 100.

    ``trimestre`` is parsed and truncated to the start of its quarter.
    """
    in_range = alignment.filter("perc_governismo >= 0 AND perc_governismo <= 100")
    with_quarter = with_pushdown_barrier(
        in_range, quarter=quarter_start(parse_date("trimestre"))
    )
    return with_quarter.filter("quarter IS NOT NULL").selectExpr(
        "id", "quarter AS trimestre", "perc_governismo", "arquivo_origem", "data_carga"
    )


def newest_values(values: DataFrame) -> DataFrame:
    """Return the latest percentage per ``id`` and quarter, breaking ties by highest value."""
    return latest_percentage(
        values, ["id", "trimestre"], "perc_governismo_trimestre", "data_carga"
    )


def create_latest_values_table(dataset: VersionedDataset) -> KeyedTable:
    """Return a keyed table that deduplicates upserted rows by the ``newest_values`` rule."""
    return KeyedTable(
        dataset, ["id", "trimestre"], ["data_carga", "perc_governismo_trimestre"]
    )


def build_radar_series(alignment: DataFrame) -> DataFrame:
    """Return one integer percentage per radar ``id`` and quarter, with its load timestamp."""
    valid_rows = get_valid_quarterly_rows(alignment.filter("id IS NOT NULL"))
    rounded_expr = f"{round_to_int('perc_governismo')} AS perc_governismo_trimestre"
    return newest_values(valid_rows.selectExpr("*", rounded_expr))


def build_chamber_series(
    alignment: DataFrame, crosswalk: DataFrame, previous_series: DataFrame | None = None
) -> DataFrame:
    """Rekey ``build_radar_series`` by chamber ``id``, deduplicating across its mapped radar ids.

    For incremental updates, pass ``previous_series`` in place of the raw rows it was built from.
    It must have been built with the same crosswalk.
    """
    series = build_radar_series(alignment)
    id_mappings = get_distinct_id_mappings(crosswalk)
    mapped = join_crosswalk(series, id_mappings, "id", "radar_id", "chamber_id")
    if previous_series is not None:
        mapped = mapped.unionByName(previous_series.select(*mapped.columns))
    return newest_values(mapped)


def get_overall_percentages(alignment: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the latest overall ``perc_governismo`` per chamber ``id``, using the max on ties."""
    order_by = ["data_carga", "total"]
    non_null_rows = alignment.filter("id IS NOT NULL AND total IS NOT NULL")
    latest_totals = latest_per_key(
        non_null_rows.selectExpr("id AS radar_id", *order_by), ["radar_id"], order_by
    )
    mapped = join_summary(
        get_distinct_id_mappings(crosswalk), latest_totals, "radar_id"
    ).drop("radar_id")
    return latest_per_key(mapped, ["chamber_id"], order_by).selectExpr(
        "chamber_id AS id", "total AS perc_governismo"
    )


def read_chamber_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_chamber_series(
        read_input(spark, data_dir, "alignment_raw"),
        read_input(spark, data_dir, "crosswalk_raw"),
    )


def read_party_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chamber series for deputies present in ``deputies_raw``, with their current party."""
    parties = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"), **PARTY_COLUMN_MAP
    )
    return join_dimension(read_chamber_series(spark, data_dir), parties, "id")
