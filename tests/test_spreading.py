"""Tests that join output for a hot key spans multiple partitions under default AQE settings."""

import pytest

from civiclake.operators.joins import join_derived_columns
from civiclake.plans.quality.identity import near_duplicate_deputies
from tests.builders import raw_deputy, write_tables


def _count_rows_per_partition(df):
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return [n_rows for _, n_rows in counts_df.collect()]


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_join_derived_columns_distributes_hot_key(spark, value):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id DIV 3000 AS key", f"{value} AS value"
    )
    partition_sizes = _count_rows_per_partition(
        join_derived_columns(df, "key", ["value"], {"twice": "2 * value"})
    )
    assert sum(partition_sizes) == 3000**2 > 3 * max(partition_sizes)


def test_near_duplicate_deputies_distributes_large_duplicate_group(spark, tmp_path):
    person = {
        "nomecivil": "ANA",
        "datanascimento": "1970-01-01",
        "municipionascimento": "VILA",
    }
    data_dir = write_tables(
        tmp_path, deputies_raw=[raw_deputy(n, **person) for n in range(3000)]
    )
    partition_sizes = _count_rows_per_partition(
        near_duplicate_deputies(spark, data_dir)
    )
    assert sum(partition_sizes) == 3000 * 2999 // 2 > 3 * max(partition_sizes)
