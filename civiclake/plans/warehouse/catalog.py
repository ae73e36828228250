"""Data dictionary for the warehouse, built from catalog metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.cleaning import nans_to_nulls
from civiclake.operators.reshape import union_all
from civiclake.plans.warehouse.build import build_models, register_sources
from civiclake.plans.warehouse.models import DATA_TESTS, LAYERS, MODELS
from civiclake.sources.lake import Lake


def warehouse_catalog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and list each column's type, lineage, tests, null count and description."""
    lake = Lake.at(spark, lake_dir)
    register_sources(lake, data_dir)
    build_models(lake)
    return union_all(*(describe_published(lake, name) for name in LAYERS))


def describe_published(lake: Lake, name: str) -> DataFrame:
    """Return one row per column of a source or model, counting nulls and NaNs in a single scan."""
    layer = LAYERS[name]
    df = lake.scan(layer, name)
    table_info = lake.spark.catalog.getTable(lake.qualified(layer, name))
    upstream = sorted(
        input_name
        for model in MODELS
        if model.name == name
        for input_name in model.inputs
    )

    def describe_column(position: int, column: str) -> dict:
        tests = (
            t.test_name
            for t in DATA_TESTS
            if (t.table_name, t.column_name) == (name, column)
        )
        comment = df.schema[column].metadata.get("comment")
        return {
            "model_name": name,
            "column_name": column,
            "layer": layer,
            "stored_as": "view" if table_info.tableType == "VIEW" else "table",
            "column_no": position,
            "data_type": df.schema[column].dataType.simpleString(),
            "upstream": ",".join(upstream),
            "tests": ",".join(sorted(tests)),
            "n_rows": F.col("n_rows"),
            "n_missing": F.col("n_rows") - F.col("n_present")[position - 1],
            "model_description": table_info.description,
            "column_description": F.lit(comment).cast("string"),
        }

    counts_df = nans_to_nulls(df).select(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, df.columns)).alias("n_present"),
    )
    column_structs = (
        F.struct(
            *(
                F.lit(value).alias(field)
                for field, value in describe_column(*indexed_column).items()
            )
        )
        for indexed_column in enumerate(df.columns, 1)
    )
    return counts_df.select(F.inline(F.array(*column_structs)))
