"""Tests for the DataFrame rename, reshape, cleaning and join operators."""

from datetime import date, datetime, timedelta

import pytest

from civiclake.operators import cleaning, columns, joins, reshape
from civiclake.operators.latest import latest_per_key, latest_percentage
from civiclake.plans.preparation.layouts import unpivot_quarters
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal

NAN = float("nan")


def test_rename_can_swap_column_names(spark):
    df = create_small_dataframe(spark, [(1, 2)], "a int, `b.c` int")
    assert columns.select_renamed(df, {"b.c": "a", "a": "b.c"}).first().a == 2
    assert columns.rename_columns(df, {"b.c": "a", "a": "b.c"}).columns == ["b.c", "a"]


def test_sanitizes_all_or_selected_column_names(spark):
    df = create_small_dataframe(spark, [], "`Nº 1` int, `a.B` int")
    assert cleaning.sanitize_column_names(df).columns == ["no_1", "a_b"]
    sanitized_df = cleaning.sanitize_column_names(
        df, ["a.B"], case="upper", symbols="remove"
    )
    assert sanitized_df.columns == ["Nº 1", "AB"]


def test_colliding_and_unknown_column_names_raise(spark):
    df = create_small_dataframe(spark, [], "`a.b` string, `a b` string")
    with pytest.raises(ValueError, match="collide"):
        cleaning.sanitize_column_names(df)
    with pytest.raises(ValueError, match="No such columns"):
        cleaning.sanitize_values(df, ["typo"])


def test_cleaning_skips_numbers_and_booleans_and_preserves_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(-1.5, True, date(2024, 1, 2), "é.", None)],
        "number double, flag boolean, day date, name string, note string",
    )
    assert_rows_equal(
        cleaning.sanitize_values_except(df), [(-1.5, True, "20240102", "E", None)]
    )
    assert_rows_equal(
        cleaning.sanitize_values_except(df, ["day", "name", "absent"]),
        [(-1.5, True, date(2024, 1, 2), "é.", None)],
    )


def test_flatten_preserves_arrays_and_handles_null_structs(spark):
    df = spark.sql(
        """SELECT if(id = 0, named_struct('b', named_struct('c.d', 1), 'e', array(2)), NULL) AS a
           FROM range(2)"""
    )
    flattened_df = reshape.flatten_structs(df)
    assert flattened_df.columns == ["a.b.c.d", "a.e"]
    assert_rows_equal(flattened_df, [(1, [2]), (None, None)])


@pytest.mark.parametrize(
    "entries", ["map('x', struct(1), 'y', struct(1))", "array(struct(1), struct(1))"]
)
def test_explode_entries_supports_maps_and_arrays(spark, entries):
    df = spark.sql(f"SELECT 7 AS page, {entries} AS entries")
    assert_rows_equal(reshape.explode_entries(df, "entries"), [(7, 1), (7, 1)])


def test_filters_and_union_follow_sql_null_semantics(spark):
    df = create_small_dataframe(
        spark, [(1, 1.0), (None, 2.0), (1, NAN)], "id int, value double"
    )
    assert reshape.filter_equals(df, "id", 1).count() == 2
    assert reshape.filter_equals(df, "id", None).count() == 0
    assert_rows_equal(reshape.drop_null_rows(df, ["id", "value"]), [(1, 1.0)])
    assert_rows_equal(reshape.union_all(df, df.select("value", "id")), df.collect() * 2)


def test_unpivot_detects_new_quarter_columns(spark):
    base_schema = "id bigint, afavor bigint, n bigint, total double"
    quarter_schema = (
        "trimestral_2031_03_31_total double, `trimestral.2031-06-30.total` double"
    )
    wide_df = create_small_dataframe(
        spark,
        [(1, 2, 3, NAN, 50.5, NAN, 9), (None, 2, 3, 1.0, 1.0, 1.0, 9)],
        f"{base_schema}, {quarter_schema}, trimestral_2031_03_31_n bigint",
    )
    expected = [
        (1, 2, 3, None, "2031-03-31", 50.5),
        (1, 2, 3, None, "2031-06-30", None),
    ]
    assert_rows_equal(unpivot_quarters(wide_df), expected)
    assert_rows_equal(
        unpivot_quarters(wide_df.select("id", "afavor", "n", "total")), []
    )
    with pytest.raises(ValueError, match="trimestral_now_total"):
        unpivot_quarters(wide_df.withColumn("trimestral_now_total", wide_df.total))


def test_crosswalk_join_drops_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    fact_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), ("c", None)], "name string, id int"
    )
    crosswalk_df = create_small_dataframe(
        spark, [(1, 10), (1, 10), (1, None), (None, 30)], "old int, new int"
    )
    mapped_df = joins.join_crosswalk(fact_df, crosswalk_df, "id", "old", "new")
    assert_rows_equal(mapped_df, [("a", 10), ("a", 10), ("a", None)])
    assert_rows_equal(joins.deduplicate_to_grain(mapped_df, ["id"]), [(10,), (None,)])


def test_salting_hot_key_produces_each_pair_once(spark):
    values = [(7, number % 9) for number in range(20)] + [(1, 0), (None, 0)]
    df = create_small_dataframe(spark, values, "id int, value int")
    joined_df = joins.join_derived_columns(
        df, "id", ["value"], {"twice": "2 * value"}, 3
    )
    expected = [
        (a, x, 2 * y) for a, x in values for b, y in values if a == b and a is not None
    ]
    assert_rows_equal(joined_df, expected)


def test_latest_per_key_returns_entire_row(spark):
    df = create_small_dataframe(
        spark,
        [("old", 1, 1, 9), (None, 1, 2, 2), ("tied", 1, 2, 1), ("x", None, 1, 1)],
        "value string, key int, time int, turn int",
    )
    latest_df = latest_per_key(df, ["key"], ["time", "turn"])
    assert_rows_equal(latest_df, [(None, 1, 2, 2), ("x", None, 1, 1)])


@pytest.mark.parametrize("year", [1900, 2025, 4000])
def test_latest_percentage_orders_by_microsecond_timestamp_then_value(spark, year):
    earlier = datetime(year, 1, 1)
    later = earlier + timedelta(microseconds=1)
    df = create_small_dataframe(
        spark,
        [(1, 100, earlier), (1, 0, later), (2, 3, later), (2, 4, later)],
        "key int, value int, time timestamp_ntz",
    )
    assert_rows_equal(
        latest_percentage(df, ["key"], "value", "time"), [(1, 0, later), (2, 4, later)]
    )
