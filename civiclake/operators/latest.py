"""Select the latest record for each key.

Both operators are aggregations, so each task partially aggregates its rows before the shuffle
and a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.quoting import quote


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key, compared lexicographically."""
    value_columns = ", ".join(quote(name) for name in df.columns if name not in keys)
    order_columns = ", ".join(map(quote, order))
    latest_df = df.groupBy(*map(quote, keys)).agg(
        F.expr(f"max_by(struct({value_columns}), struct({order_columns})) AS _latest")
    )
    return latest_df.selectExpr(
        *(
            quote(name) if name in keys else f"_latest.{quote(name)}"
            for name in df.columns
        )
    )


def latest_percentage(
    df: DataFrame, keys: Sequence[str], value_col: str, time_col: str
) -> DataFrame:
    """Return the latest integer percentage (0 to 100) per key, breaking ties by highest value.

    Timestamp and value are packed into one 64-bit sort key. This allows hash aggregation, whereas
    ``latest_per_key`` has to sort, and is much faster than a decimal key. One such key covers only
    half of the years 1 to 9999, so each half is aggregated separately and the later one wins.
    """
    value_col, time_col = quote(value_col), quote(time_col)

    def latest_in_range(range_condition: str, midpoint_year: int) -> str:
        offset = f"{time_col} - TIMESTAMP_NTZ '{midpoint_year}-01-01'"
        sort_key = f"({offset}) * 101 + {value_col} * INTERVAL 1 MICROSECOND"
        return f"max_by({value_col}, if({range_condition}, {sort_key}, NULL))"

    in_upper_half = f"{time_col} >= TIMESTAMP_NTZ '5000-01-01'"
    latest_value = f"coalesce({latest_in_range(in_upper_half, 7500)}, {latest_in_range(f'NOT {in_upper_half}', 2500)})"
    return df.groupBy(*map(quote, keys)).agg(
        F.expr(f"{latest_value} AS {value_col}"),
        F.expr(f"max({time_col}) AS {time_col}"),
    )
