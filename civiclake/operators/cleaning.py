"""Normalise column names and text values across a DataFrame."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from civiclake.functions import text
from civiclake.functions.numbers import nan_to_null
from civiclake.functions.text import CaseMode, SpaceMode, SymbolMode
from civiclake.operators.columns import map_columns, rename_columns, require_columns


def sanitize_column_names(
    rows: DataFrame,
    columns: Collection[str] = (),
    case: CaseMode = "lower",
    spaces: SpaceMode = "replace",
    symbols: SymbolMode = "replace",
) -> DataFrame:
    """Normalise the given column names (all by default). Raises on a name collision."""
    require_columns(rows, columns)
    target_columns = columns or rows.columns
    return rename_columns(
        rows,
        {
            name: text.normal_name(name, case, spaces, symbols)
            for name in target_columns
        },
    )


def fold_accents(rows: DataFrame, columns: Collection[str] = ()) -> DataFrame:
    """Fold Latin text to ASCII in the given columns (all by default)."""
    return _map_text_columns(rows, text.fold_accents, columns or rows.columns)


def sanitize_values(
    rows: DataFrame,
    columns: Collection[str] = (),
    case: CaseMode = "upper",
    spaces: SpaceMode = "keep",
    symbols: SymbolMode = "remove",
) -> DataFrame:
    """Normalise the values in the given columns (all by default), preserving nulls."""
    return _map_text_columns(
        rows,
        lambda value: text.sanitize(value, case, spaces, symbols),
        columns or rows.columns,
    )


def sanitize_values_except(
    rows: DataFrame,
    exclude: Collection[str] = (),
    case: CaseMode = "upper",
    spaces: SpaceMode = "keep",
    symbols: SymbolMode = "remove",
) -> DataFrame:
    """Normalise and trim all columns not in ``exclude``. Unknown names in ``exclude`` are ignored."""
    columns = [name for name in rows.columns if name not in exclude]
    return _map_text_columns(
        rows, lambda value: text.clean_text(value, case, spaces, symbols), columns
    )


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every float and double column."""
    float_columns = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    return map_columns(rows, nan_to_null, float_columns)


def _map_text_columns(
    rows: DataFrame, expr_fn: Callable[[str], str], columns: Collection[str]
) -> DataFrame:
    """Cast the given columns to string and apply ``expr_fn``, skipping numeric and boolean ones."""
    skipped_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    }
    return map_columns(
        rows, lambda value: expr_fn(f"string({value})"), set(columns) - skipped_columns
    )
