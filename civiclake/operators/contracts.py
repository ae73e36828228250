"""Schema contracts: declaration, type coercion, validation and quarantine of failing rows."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import nan_to_null, parse_integer, parse_number
from civiclake.functions.quoting import literal, quote
from civiclake.operators.joins import join_summary
from civiclake.storage import materialize

REASONS_TYPE = "array<struct<column_name: string, check_name: string>>"
IS_VALID = "size(reasons) = 0"
IS_INVALID = "size(reasons) > 0"


@dataclass(frozen=True)
class Field:
    """A column definition. ``data_type`` is a Spark SQL type name.

    All bounds are inclusive. Date and time bounds are strings that are cast to the column's type.
    """

    name: str
    data_type: str = "string"
    nullable: bool = True
    min_value: float | None = None
    max_value: float | None = None
    min_time: str | None = None
    max_time: str | None = None


@dataclass(frozen=True)
class Contract:
    """The required columns of a table. Extra columns are allowed and pass through."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote(field.name)} {field.data_type}" for field in self.fields
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "Contract":
        return cls(tuple(Field(**field) for field in json.loads(text)["fields"]))


class Check(NamedTuple):
    """Identifies a check on a column. Failed checks are reported as rejection reasons."""

    column_name: str
    check_name: str


class GateResult(NamedTuple):
    """Validated rows split by whether their batch passed; each row is either accepted or rejected.

    ``failed_batches`` holds each failed batch's ``n_bad_rows`` and distinct, sorted
    ``batch_reasons``. Rejected rows include ``batch_reasons`` alongside their own ``reasons``.
    """

    accepted: DataFrame
    rejected: DataFrame
    failed_batches: DataFrame


def reasons(failure_conditions: Mapping[Check, str]) -> str:
    """Build a SQL expression for the array of checks that a row fails."""
    reason_exprs = "".join(
        f", if({condition}, array(({literal(column)}, {literal(check)})), array())"
        for (column, check), condition in failure_conditions.items()
    )
    return f"cast(concat(array(){reason_exprs}) AS {REASONS_TYPE})"


def validate(
    df: DataFrame,
    contract: Contract,
    integer_parser: Callable[[str], str] = parse_integer,
) -> DataFrame:
    """Cast the declared columns to their types and add each row's failed checks as ``reasons``.

    Values that cannot be cast become null. ``integer_parser`` builds the SQL expression that
    converts strings and variants to ``bigint``.
    """
    typed_df, typed_names, failure_conditions = _cast_and_build_checks(
        df, contract, integer_parser
    )
    select_exprs = (
        f"{typed_names.get(name, quote(name))} AS {quote(name)}" for name in df.columns
    )
    return typed_df.selectExpr(
        *select_exprs, f"{reasons(failure_conditions)} AS reasons"
    )


def coerce_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast the declared columns and list those that failed to cast in ``failed_columns``."""
    failed_columns_expr = (
        "filter(reasons, reason -> reason.check_name = 'coercible').column_name"
    )
    return validate(df, contract).selectExpr(
        "* EXCEPT (reasons)",
        f"array_join({failed_columns_expr}, ',') AS failed_columns",
    )


def count_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Count failures in a single scan, returning one row per check, including passing checks.

    ``failures`` is a row count, except for the ``present`` check, where it is 1 or 0.
    """
    typed_df, _, failure_conditions = _cast_and_build_checks(
        df, contract, parse_integer
    )
    count_exprs = ", ".join(
        f"({literal(column)}, {literal(check)},"
        f" {'bigint' if check == 'present' else 'count_if'}({condition}))"
        for (column, check), condition in failure_conditions.items()
    )
    return typed_df.agg(F.expr(f"array({count_exprs}) AS counts")).selectExpr(
        "inline(counts) AS (column_name, check_name, failures)"
    )


def apply_quality_gate(validated_df: DataFrame, batch_column: str) -> GateResult:
    """Reject every row of any batch, such as a file or a load, that contains an invalid row.

    The failed batches are computed once and materialized. If there are few, Spark broadcasts
    them, which avoids shuffling the input rows.
    """
    invalid_df = validated_df.filter(IS_INVALID)
    batch_summary_df = invalid_df.groupBy(quote(batch_column)).agg(
        F.expr("count(*) AS n_bad_rows"),
        # The set holds distinct combinations of checks, so it does not grow with the batch size.
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(reasons)))) AS batch_reasons"
        ),
    )
    failed_batches_df = materialize(batch_summary_df, "failed-batches")
    return GateResult(
        accepted=join_summary(
            validated_df, failed_batches_df, batch_column, "left_anti"
        ).drop("reasons"),
        rejected=join_summary(validated_df, failed_batches_df, batch_column).drop(
            "n_bad_rows"
        ),
        failed_batches=failed_batches_df,
    )


def _cast_and_build_checks(
    df: DataFrame, contract: Contract, integer_parser: Callable[[str], str]
) -> tuple[DataFrame, dict[str, str], dict[Check, str]]:
    """Return ``df`` with typed copies of the declared columns, their names, and failure conditions."""
    source_types = dict(df.dtypes)
    cast_exprs = []
    typed_names = {}
    failure_conditions = {}
    for i, field in enumerate(contract.fields):
        source_type = source_types.get(field.name)
        failure_conditions[Check(field.name, "present")] = (
            "false" if source_type else "true"
        )
        if source_type is None:
            continue
        value = quote(field.name)
        if source_type in ("float", "double"):
            value = nan_to_null(value)
        elif source_type == "variant":
            value = f"if(is_variant_null({value}), NULL, {value})"
        typed_column = typed_names[field.name] = f"_typed_{i}"
        cast_exprs.append(
            f"{_cast(value, source_type, field.data_type, integer_parser)} AS {typed_column}"
        )
        for check, condition in _value_failure_conditions(field, value, typed_column):
            failure_conditions[Check(field.name, check)] = condition
    return df.selectExpr("*", *cast_exprs), typed_names, failure_conditions


def _cast(
    value: str, source_type: str, target_type: str, integer_parser: Callable[[str], str]
) -> str:
    if source_type in ("string", "variant") and target_type == "bigint":
        return integer_parser(value)
    if source_type == "string" and target_type == "double":
        return parse_number(value)
    return f"try_cast({value} AS {target_type})"


def _value_failure_conditions(
    field: Field, value: str, typed_column: str
) -> Iterator[tuple[str, str]]:
    if not field.nullable:
        yield "not_null", f"{value} IS NULL"
    if field.data_type != "string":
        yield "coercible", f"{value} IS NOT NULL AND {typed_column} IS NULL"
    bounds = (
        ("min_value", "<", field.min_value, "double"),
        ("max_value", ">", field.max_value, "double"),
        ("min_time", "<", field.min_time, field.data_type),
        ("max_time", ">", field.max_time, field.data_type),
    )
    for check, operator, bound, bound_type in bounds:
        if bound is not None:
            yield check, f"{typed_column} {operator} cast({literal(str(bound))} AS {bound_type})"
