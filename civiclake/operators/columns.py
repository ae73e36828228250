"""Select, rename and transform columns by name."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from civiclake.functions.quoting import quote


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise if a column is missing, so that a misspelt name is not silently skipped."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"No such columns: {missing}")


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping``, in order, aliased to their new names."""
    return df.selectExpr(
        *(f"{quote(old)} AS {quote(new)}" for old, new in column_mapping.items())
    )


def select_by_name(df: DataFrame, without: str, unless: str) -> DataFrame:
    """Drop columns whose name contains ``without``, except those that also contain ``unless``."""
    selected_columns = [
        name for name in df.columns if without not in name or unless in name
    ]
    return df.selectExpr(*map(quote, selected_columns))


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Raises on a case-insensitive name collision."""
    names = [column_mapping.get(name, name) for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names collide after renaming: {duplicates}")
    return df.toDF(*names)


def rename_by_regex(
    df: DataFrame, substring: str, pattern: str, template: str = r"\g<0>"
) -> DataFrame:
    """Rename each column whose name contains ``substring`` to its first match of ``pattern``.

    ``template`` may rearrange the capture groups. Raises if a selected name has no match.
    """
    matches = {
        name: re.search(pattern, name) for name in df.columns if substring in name
    }
    unmatched = [name for name, match in matches.items() if match is None]
    if unmatched:
        raise ValueError(f"No {pattern!r} in the names of columns {unmatched}")
    return rename_columns(
        df, {name: match.expand(template) for name, match in matches.items()}
    )


def map_columns(
    df: DataFrame, expr_fn: Callable[[str], str], columns: Collection[str]
) -> DataFrame:
    """Apply a ``civiclake.functions`` expression builder to the given columns in one projection."""
    require_columns(df, columns)
    return df.selectExpr(
        *(
            (
                f"{expr_fn(quote(name))} AS {quote(name)}"
                if name in columns
                else quote(name)
            )
            for name in df.columns
        )
    )


def alias_expressions(expressions: Mapping[str, str]) -> Sequence[str]:
    """Alias each SQL expression to its key, for use with ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the column's expression, which would parse
    every value twice. It cannot push the filter below a generator.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(expressions))})))"
    )
