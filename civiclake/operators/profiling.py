"""Column profiling and schema inference, in a single scan over all columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from civiclake.functions.numbers import parse_integer
from civiclake.functions.quoting import literal, quote
from civiclake.operators.cleaning import nans_to_nulls
from civiclake.operators.contracts import Contract, Field

_TIME_TYPES = TimestampNTZType | TimestampType | DateType

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's narrowest ``data_type``, ``nullable`` flag, and min and max values.

    A string column is inferred as ``bigint`` if all its values are integers, or as ``double`` if
    all are numeric and some have a fractional part. Other columns keep their type.
    """
    value_exprs = ", ".join(_typed_value_expr(field) for field in df.schema)
    stack_expr = f"stack({len(df.columns)}, {value_exprs})"
    stats_df = (
        nans_to_nulls(df)
        .selectExpr(f"{stack_expr} AS (column_name, is_null, text, number, time)")
        .selectExpr(
            "column_name",
            "is_null",
            "time",
            "contains(text, '.') AS has_fraction",
            f"if({parse_integer('text')} IS NULL, number, double(text)) AS number",
        )
        .groupBy("column_name")
        .agg(
            F.expr("bool_or(is_null) AS nullable"),
            F.expr("bool_or(has_fraction) AS has_fraction"),
            F.expr(
                "count(number) > 0 AND bool_and(is_null OR number IS NOT NULL) AS is_numeric"
            ),
            F.expr("min(number) AS least"),
            F.expr("max(number) AS greatest"),
            F.expr("string(min(time)) AS min_time"),
            F.expr("string(max(time)) AS max_time"),
        )
    )
    # Build the column list from the schema so that an empty table still yields a row per column.
    schema_values = ", ".join(
        f"({literal(name)}, {literal(dtype)})" for name, dtype in df.dtypes
    )
    columns_df = df.sparkSession.sql(
        f"VALUES {schema_values} AS listed (column_name, stored_type)"
    )
    return columns_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        """CASE WHEN stored_type = 'string' AND is_numeric THEN if(has_fraction, 'double', 'bigint')
                ELSE stored_type END AS data_type""",
        "coalesce(nullable, false) AS nullable",
        "if(is_numeric, least, NULL) AS min_value",
        "if(is_numeric, greatest, NULL) AS max_value",
        "min_time",
        "max_time",
    )


def _typed_value_expr(field: StructField) -> str:
    column = quote(field.name)
    text_expr = column if isinstance(field.dataType, StringType) else "NULL"
    number_expr = column if isinstance(field.dataType, NumericType) else "NULL"
    time_expr = column if isinstance(field.dataType, _TIME_TYPES) else "NULL"
    casts = f"string({text_expr}), double({number_expr}), cast({time_expr} AS timestamp_ntz)"
    return f"{literal(field.name)}, {column} IS NULL, {casts}"


def infer_contract(df: DataFrame) -> Contract:
    """Infer the strictest contract that the data satisfies."""
    fields = {row.column_name: Field(*row) for row in describe_columns(df).collect()}
    return Contract(tuple(fields[name] for name in df.columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row and missing counts, bounds and approximate distinct count."""
    profile_exprs = ", ".join(_profile_expr(field) for field in df.schema)
    return nans_to_nulls(df).selectExpr(f"inline(array({profile_exprs}))")


def _profile_expr(field: StructField) -> str:
    column = quote(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    is_temporal = isinstance(field.dataType, _TIME_TYPES)
    hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"""struct(
        {literal(field.name)} AS column_name,
        count(*) AS n_rows,
        count(*) - count({column}) AS n_missing,
        double({f"min({column})" if is_numeric else "NULL"}) AS min_number,
        double({f"max({column})" if is_numeric else "NULL"}) AS max_number,
        cast({f"min({column})" if is_temporal else "NULL"} AS timestamp_ntz) AS min_time,
        cast({f"max({column})" if is_temporal else "NULL"} AS timestamp_ntz) AS max_time,
        hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS})) AS approx_distinct
    )"""
