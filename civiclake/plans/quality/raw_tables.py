"""Raw table audits: unparseable dates, incomplete loads, and rows dropped by joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.functions.numbers import round_to_int
from civiclake.operators.cleaning import nans_to_nulls
from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.joins import join_summary
from civiclake.operators.reshape import union_all, unpivot
from civiclake.plans.inputs import read_input
from civiclake.session import get_shuffle_partitions
from civiclake.storage import materialize

_DATE_COLUMNS = {
    "deputies_raw": ("datanascimento", "datafalecimento"),
    "alignment_raw": ("trimestre",),
}
_ROWS_PER_TASK = 2_000_000


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable date strings, which the warehouse would silently convert to null."""
    unpivoted_dfs = (
        unpivot(
            read_input(spark, data_dir, table), [], columns, "column_name", "date_text"
        ).select(F.lit(table).alias("table_name"), "*")
        for table, columns in _DATE_COLUMNS.items()
    )
    date_counts = (
        union_all(*unpivoted_dfs)
        .filter("date_text IS NOT NULL")
        .groupBy("table_name", "column_name", "date_text")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return (
        with_pushdown_barrier(date_counts, date=parse_date("date_text"))
        .filter("date IS NULL")
        .drop("date")
    )


def load_audit(
    spark: SparkSession, data_dir: str, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Check each alignment load for a complete deputy-by-date grid and out-of-range values.

    A load has about as many (deputy, date) pairs as rows, so a distinct count would keep every row
    in memory. Instead, each date string is assigned one bit, and a deputy's dates are stored as a
    bitmap of 64-bit words. Distinct ids are counted in a separate, column-pruned scan.
    """
    alignment = nans_to_nulls(read_input(spark, data_dir, "alignment_raw"))
    load_key = ("arquivo_origem", "data_carga")
    bitmap_index = _build_date_bitmap_index(alignment, rows_per_task)
    indexed = alignment.join(bitmap_index, "trimestre", "left")
    # Rows with rare dates seldom share a bitmap word, so scale the partition count with them.
    n_rare_rows = bitmap_index.filter("word > 0").agg(F.sum("count")).first()[0] or 0
    if n_rare_rows > rows_per_task:
        n_partitions = max(
            get_shuffle_partitions(spark), n_rare_rows // rows_per_task + 1
        )
        indexed = indexed.repartition(n_partitions, *load_key, "word", "id")
    deputy_bitmaps = indexed.groupBy(*load_key, "word", "id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("bit_or(nvl(bit, 0)) AS dates"),
        F.expr("count_if(perc_governismo IS NULL) AS n_gaps"),
        F.expr(
            "count_if(perc_governismo < 0 OR perc_governismo > 100) AS n_out_of_range"
        ),
    )
    cell_counts = deputy_bitmaps.groupBy(*load_key, "word").agg(
        F.expr("bit_count(bit_or(dates)) AS n_dates"),
        F.expr("sum(nvl2(id, bit_count(dates), 0)) AS n_cells"),
        *(
            F.sum(column).alias(column)
            for column in ("n_rows", "n_gaps", "n_out_of_range")
        ),
    )
    id_counts = alignment.groupBy(*load_key).agg(F.expr("count(DISTINCT id) AS n_ids"))
    count_columns = (
        "n_rows",
        "n_ids",
        "n_dates",
        "n_cells",
        "n_gaps",
        "n_out_of_range",
    )
    return (
        cell_counts.unionByName(id_counts, allowMissingColumns=True)
        .groupBy(*load_key)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .selectExpr(
            "*", "n_rows = n_cells AND n_cells = n_ids * n_dates AS is_complete"
        )
    )


def gold_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per radar id, whether the warehouse's inner joins drop or fan out its rows.

    Counts are multiplied instead of joining the rows, so this is cheap to run before a build.
    """
    alignment_counts = (
        read_input(spark, data_dir, "alignment_raw")
        .filter("id IS NOT NULL")
        .groupBy(F.expr("id AS id_deputado_radar"))
        .agg(
            F.expr("count(*) AS n_raw_rows"),
            F.expr(f"count({round_to_int('perc_governismo')}) AS n_values"),
        )
    )
    deputy_counts = (
        read_input(spark, data_dir, "deputies_raw")
        .filter("id IS NOT NULL")
        .groupBy(F.expr("id AS id_parlamentar"))
        .count()
    )
    crosswalk = read_input(spark, data_dir, "crosswalk_raw")
    mapping_counts = (
        join_summary(crosswalk, deputy_counts, "id_parlamentar", "left")
        .groupBy(F.expr("id_parlamentar_voz AS id_deputado_radar"))
        .agg(F.expr("count(*) AS n_mappings"), F.expr("sum(count) AS n_matches"))
    )
    return (
        alignment_counts.join(mapping_counts, "id_deputado_radar", "left")
        .fillna(0, ["n_mappings", "n_matches"])
        .selectExpr(
            "*",
            "n_values * n_matches AS n_gold_rows",
            """CASE WHEN n_mappings = 0 THEN 'unmapped'
                    WHEN n_matches = 0 THEN 'no_deputy'
                    WHEN n_values = 0 THEN 'no_values'
                    WHEN n_matches > 1 THEN 'multiplied'
                    ELSE 'ok' END AS finding""",
        )
    )


def _build_date_bitmap_index(alignment: DataFrame, rows_per_task: int) -> DataFrame:
    """Map each date string to its row ``count`` and a unique bitmap ``word`` and ``bit``.

    Within each partition, the most frequent dates are numbered first. The index is materialized
    so that every task and retry sees the same assignment.
    """
    dated_rows = alignment.filter("trimestre IS NOT NULL")
    date_counts = materialize(dated_rows.groupBy("trimestre").count(), "date-counts")
    numbered_dates = (
        date_counts.repartition(date_counts.count() // rows_per_task + 1, "trimestre")
        .sortWithinPartitions(F.desc("count"), "trimestre")
        .selectExpr("*", "monotonically_increasing_id() AS number")
    )
    bitmap_index = numbered_dates.selectExpr(
        "trimestre",
        "count",
        "number DIV 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bit",
    )
    return materialize(bitmap_index, "date-bits")
