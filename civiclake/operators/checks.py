"""Data quality tests. Each check returns its failing rows, so an empty result means it passed."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.quoting import literal, quote
from civiclake.operators.reshape import union_all


@dataclass(frozen=True)
class DataTest:
    """A test declared on one column of a table."""

    table_name: str
    column_name: str
    test_name: Literal["not_null", "unique"]


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each failing row once per null tested column, identified by ``column_name``."""
    failing_df = df.filter(" OR ".join(f"{quote(name)} IS NULL" for name in columns))
    name_exprs = ", ".join(
        f"if({quote(name)} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return failing_df.selectExpr(
        f"explode(array_compact(array({name_exprs}))) AS column_name", "*"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values, with their counts in ``n_rows``."""
    return (
        df.filter(f"{quote(column)} IS NOT NULL")
        .groupBy(quote(column))
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def run_data_tests(
    tests: Sequence[DataTest], load_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Run all tests and return one row per test with its ``failures`` count and ``passed`` flag.

    Tests on the same table share one scan; each uniqueness test after the first needs its own.
    """
    results = []
    for name in dict.fromkeys(test.table_name for test in tests):
        table_tests = [test for test in tests if test.table_name == name]
        extra_unique_tests = [
            test for test in table_tests if test.test_name == "unique"
        ][1:]
        shared_scan_tests = [
            test for test in table_tests if test not in extra_unique_tests
        ]
        df = load_table(name)
        results += [_count_failures(df, shared_scan_tests)]
        results += [_count_failures(df, [test]) for test in extra_unique_tests]
    return union_all(*results).selectExpr("*", "failures = 0 AS passed")


def _count_failures(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Count the failures of each test in one scan. At most one may be a uniqueness test."""
    keys = [quote(test.column_name) for test in tests if test.test_name == "unique"]
    agg_exprs, result_exprs = [], []
    for i, test in enumerate(tests):
        column = quote(test.column_name)
        is_unique = test.test_name == "unique"
        failures_expr = (
            f"bigint(count({column}) > 1)"
            if is_unique
            else f"count_if({column} IS NULL)"
        )
        agg_exprs.append(F.expr(f"{failures_expr} AS _failures_{i}"))
        test_fields = ", ".join(
            f"{literal(value)} AS {name}" for name, value in asdict(test).items()
        )
        result_exprs.append(
            f"struct({test_fields}, nvl(sum(_failures_{i}), 0) AS failures)"
        )
    totals_df = (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(f"array({', '.join(result_exprs)}) AS results")
    )
    return totals_df.selectExpr("inline(results)")
