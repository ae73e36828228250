"""Aggregate quarterly percentages into one profile row per deputy for the model-fitting jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.storage import materialize


def materialize_profiles(series_df: DataFrame, *group_columns: str) -> DataFrame:
    """Materialize each ``id``'s ``percentages`` by quarter, with their count and mean, for reuse."""
    entries_expr = (
        "sort_array(collect_list(struct(trimestre, perc_governismo_trimestre)))"
    )
    profiles_df = series_df.groupBy("id", *group_columns).agg(
        F.expr("count(*) AS n_quarters"),
        F.expr("avg(perc_governismo_trimestre) AS mean_perc"),
        F.expr(f"map_from_entries({entries_expr}) AS percentages"),
    )
    return materialize(profiles_df, "profiles")


def collect_quarters(profiles_df: DataFrame) -> list[date]:
    """Return the sorted distinct quarters with data; the calendar bounds the size of the collect."""
    rows = profiles_df.selectExpr("explode(map_keys(percentages))").distinct().collect()
    return sorted(quarter for (quarter,) in rows)


def add_feature_vectors(profiles_df: DataFrame, quarters: list[date]) -> DataFrame:
    """Add a ``vector`` of quarterly percentages, imputing missing ones with the deputy's mean."""
    value_exprs = (
        f"coalesce(try_element_at(percentages, DATE '{quarter}'), mean_perc)"
        for quarter in quarters
    )
    return profiles_df.selectExpr(
        "*", f"cast(array({', '.join(value_exprs)}) AS array<double>) AS vector"
    )
