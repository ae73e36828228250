"""Filter and union DataFrames, and reshape between nested, wide and long formats."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from civiclake.functions.quoting import quote
from civiclake.operators.columns import alias_expressions


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.dropna(subset=[quote(name) for name in columns])


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; nulls never match."""
    return df.filter(F.col(quote(column)) == F.lit(value))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and nulls."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into ``a.b.c`` columns, leaving arrays and maps unchanged."""
    leaf_columns = {
        separator.join(path): ".".join(map(quote, path))
        for path in _leaf_paths(df.schema)
    }
    return df.selectExpr(*alias_expressions(leaf_columns))


def _leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def explode_entries(df: DataFrame, column: str) -> DataFrame:
    """Explode a map or array of structs into rows, replacing the column with the struct's fields.

    Map keys are discarded, because sources that key entries by id repeat the id in each entry.
    """
    entries = quote(column)
    if isinstance(df.schema[column].dataType, MapType):
        entries = f"map_values({entries})"
    other_columns = [quote(name) for name in df.columns if name != column]
    return df.selectExpr(*other_columns, f"inline({entries})")


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot from wide to long format, keeping nulls. Returns no rows if ``values`` is empty."""
    id_columns = [quote(name) for name in ids]
    if not values:
        null_columns = {
            name_column: "cast(NULL AS string)",
            value_column: "cast(NULL AS double)",
        }
        return df.selectExpr(*id_columns, *alias_expressions(null_columns)).filter(
            "false"
        )
    return df.unpivot(
        id_columns, [quote(name) for name in values], name_column, value_column
    )
