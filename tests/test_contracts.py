"""Tests for contract type coercion, quality gates, contract inference and table profiling."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.operators import checks, contracts, profiling
from civiclake.operators.contracts import Contract, Field
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal

CONTRACT = Contract(
    (
        Field("id", "bigint", nullable=False),
        Field("name", nullable=False),
        Field("share", "double", min_value=0, max_value=1),
    )
)


def _count_failures(df, contract):
    report_rows = contracts.count_failures(df, contract).collect()
    return {
        (column, check): failures for column, check, failures in report_rows if failures
    }


def test_coerce_types_reports_failed_casts_and_keeps_extra_columns(spark):
    df = create_small_dataframe(
        spark,
        [("57.9", "", "1e-1", "x"), ("", None, "half", "y"), (None, "a", None, "z")],
        "id string, name string, share string, extra string",
    )
    assert_rows_equal(
        contracts.coerce_types(df, CONTRACT),
        [
            (57, "", 0.1, "x", ""),
            (None, None, None, "y", "id,share"),
            (None, "a", None, "z", ""),
        ],
    )


def test_counts_failures_for_each_check_type(spark):
    df = create_small_dataframe(
        spark,
        [(float("nan"), float("nan")), (1e30, -1.0), (1.5, 2.0), (1.5, 2.0)],
        "id double, share double",
    )
    assert _count_failures(df, CONTRACT) == {
        ("id", "not_null"): 1,
        ("id", "coercible"): 1,
        ("name", "present"): 1,
        ("share", "min_value"): 1,
        ("share", "max_value"): 2,
    }


@pytest.mark.parametrize("n_rows", [0, 3])
def test_missing_column_is_reported_once_regardless_of_row_count(spark, n_rows):
    report_df = contracts.count_failures(
        spark.range(n_rows), Contract((Field("name"),))
    )
    assert_rows_equal(report_df, [("name", "present", 1)])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.sampled_from("abcde") | st.none(), st.sampled_from("11111x")))
)
def test_quality_gate_accepts_or_rejects_whole_batches(spark, rows):
    df = create_small_dataframe(spark, rows, "file string, id string")
    validated_df = contracts.validate(df, Contract((Field("id", "bigint"),)))
    accepted_df, rejected_df, failed_batches_df = contracts.apply_quality_gate(
        validated_df, "file"
    )
    invalid_files = {file for file, value in rows if value == "x"}
    assert_rows_equal(failed_batches_df.select("file"), zip(invalid_files))
    assert_rows_equal(
        accepted_df, [(file, 1) for file, _ in rows if file not in invalid_files]
    )
    assert_rows_equal(
        rejected_df.selectExpr("file", "size(reasons)", "batch_reasons.check_name"),
        [
            (file, int(value == "x"), ["coercible"])
            for file, value in rows
            if file in invalid_files
        ],
    )


def test_table_satisfies_its_inferred_contract(spark):
    df = create_small_dataframe(
        spark,
        [
            (" +7", "1", "1", None, str(2**63), 1),
            (str(2**63 - 1), "-2.5", "", None, "1", None),
        ],
        "whole string, mixed string, blank string, nulls string, huge string, typed int",
    )
    inferred = profiling.infer_contract(df)
    assert inferred.fields == (
        Field("whole", "bigint", False, 7, 2.0**63),
        Field("mixed", "double", False, -2.5, 1),
        Field("blank", "string", False),
        Field("nulls", "string", True),
        Field("huge", "string", False),
        Field("typed", "int", True, 1, 1),
    )
    assert Contract.from_json(inferred.to_json()) == inferred
    assert _count_failures(df, inferred) == {}


@pytest.mark.parametrize("data_type", ["date", "timestamp", "timestamp_ntz"])
def test_inferred_time_bounds_flag_out_of_range_rows(spark, data_type):
    def make_days_df(start, end):
        day_expr = "DATE '2024-01-10' + int(id)"
        return spark.range(start, end + 1).selectExpr(
            f"cast({day_expr} AS {data_type}) AS day"
        )

    inferred = Contract.from_json(
        profiling.infer_contract(make_days_df(0, 3)).to_json()
    )
    assert _count_failures(make_days_df(-1, 5), inferred) == {
        ("day", "min_time"): 1,
        ("day", "max_time"): 2,
    }


def test_unique_and_not_null_checks_report_violations(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (1, None), (None, None), (None, 2)], "a int, b int"
    )
    assert_rows_equal(checks.check_unique(df, "a"), [(1, 2)])
    assert_rows_equal(
        checks.check_not_null(df, "a", "b"),
        [("b", 1, None), ("a", None, None), ("b", None, None), ("a", None, 2)],
    )
