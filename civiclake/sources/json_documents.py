"""Parse JSON documents into rows, from a ``payload`` column or a directory of files."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from civiclake.functions.documents import NO_PARSER_LIMITS, is_well_formed, parse_json
from civiclake.functions.quoting import quote
from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.reshape import explode_entries, flatten_structs
from civiclake.sources.files import read_text_files
from civiclake.sources.versions import FileFormat

JSON_LINES = FileFormat(
    "json",
    {
        "ignoreNullFields": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
        **NO_PARSER_LIMITS,
    },
)

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


def list_items(documents_df: DataFrame, key: str, item_schema: str) -> DataFrame:
    """Explode the array under ``key`` into one row per object, keeping the non-payload columns.

    Nested values are not flattened. A document without such an array produces no rows.
    """
    # Parse items as variants first, so a type mismatch in one does not affect the others.
    variants_expr = _json_field_expr(key, "array<variant>")
    items_expr = (
        f"array_compact(try_cast({variants_expr} AS array<struct<{item_schema}>>))"
    )
    return explode_entries(
        with_pushdown_barrier(documents_df, _items=items_expr).drop("payload"), "_items"
    )


def object_fields(documents_df: DataFrame, key: str | None, schema: str) -> DataFrame:
    """Flatten the object under ``key``, or the whole document, into columns with dotted names.

    ``has_object`` indicates whether the object exists. Missing fields are null, fields not in the
    schema are ignored, and a string field accepts any JSON value.
    """
    if key is None:
        parsed_expr = parse_json("payload", schema)
        object_expr = rf"if(payload RLIKE '^\\s*\\{{', {parsed_expr}, NULL)"
    else:
        object_expr = _json_field_expr(key, f"struct<{schema}>")
    return flatten_structs(
        with_pushdown_barrier(documents_df, _object=object_expr).selectExpr(
            "* EXCEPT (_object)", "_object IS NOT NULL AS has_object", "_object.*"
        )
    )


def read_json_list(
    spark: SparkSession, path: str, key: str, item_schema: str | None = None
) -> DataFrame:
    """Apply ``list_items`` to a JSON file or directory, including each row's ``file_name``.

    If no schema is given, it is inferred in an extra pass.
    """
    documents_df = _read_documents(spark, path)
    if item_schema is None:
        inferred_type = _infer_field_type(spark, path, key)
        if not (
            isinstance(inferred_type, ArrayType)
            and isinstance(inferred_type.elementType, StructType)
        ):
            return documents_df.select("file_name").filter("false")
        item_schema = inferred_type.elementType.toDDL()
    return list_items(documents_df, key, item_schema)


def read_json_object(
    spark: SparkSession, path: str, key: str | None = None, schema: str | None = None
) -> DataFrame:
    """Return one flattened row, with its ``file_name``, per JSON file that contains the object.

    If no schema is given, it is inferred in an extra pass.
    """
    documents_df = _read_documents(spark, path)
    if schema is None:
        inferred_type = _infer_field_type(spark, path, key)
        if not isinstance(inferred_type, StructType):
            return documents_df.select("file_name").filter("false")
        schema = inferred_type.toDDL()
    return (
        object_fields(documents_df, key, schema)
        .filter("has_object")
        .drop("payload", "has_object")
    )


def _json_field_expr(key: str, data_type: str) -> str:
    return f"{parse_json('payload', f'{quote(key)} {data_type}')}.{quote(key)}"


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_text_files(spark, path, "payload").filter(is_well_formed("payload"))


def _infer_field_type(
    spark: SparkSession, path: str, key: str | None
) -> DataType | None:
    reader = spark.read.options(**NO_PARSER_LIMITS)
    schema = reader.json(path, multiLine=True, mode="DROPMALFORMED").schema
    if key is None:
        return schema or None
    return schema[key].dataType if key in schema.names else None


def shape_key(key: str) -> str:
    """Build SQL for a schema fingerprint of the object under ``key``.

    Payloads share a fingerprint only if their objects have the same leaf fields. If the value
    cannot be parsed as a variant, the whole payload is hashed instead.
    """
    return f"unhex(sha2(nvl(schema_of_variant({_json_field_expr(key, 'variant')}), payload), 256))"


def object_shape(payload_column: str, key: str) -> Column:
    """Return the leaf fields of the object under ``key`` as JSON-encoded, sorted [path, type] pairs.

    The result is null if the document is malformed or has no such object. Documents are traversed
    in a Python UDF, so apply this to only one document per ``shape_key``.
    """

    @F.arrow_udf("string")
    def shapes(payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            object_pairs_hook=_build_type_tree,
            parse_int=float,
            parse_constant=_reject_json_constant,
        )
        type_trees = [
            _parse_type_tree(key, text, decoder) for text in payloads.to_pylist()
        ]
        shape_by_tree = {
            tree: json.dumps(sorted(set(_iter_leaf_types(tree))))
            for tree in set(type_trees) - {None}
        }
        return pa.array([shape_by_tree.get(tree) for tree in type_trees], pa.string())

    return shapes(payload_column)


def _build_type_tree(members: list[tuple[str, object]]) -> tuple:
    """Pair each key of an object with its value's type, or with the nested object's type tree."""
    return tuple(
        (name, value if type(value) is tuple else type(value))
        for name, value in members
    )


def _parse_type_tree(
    key: str, text: str | None, decoder: json.JSONDecoder
) -> tuple | None:
    try:
        document = decoder.decode(text or "")
    except (ValueError, RecursionError):
        return None
    subtree = dict(document).get(key) if isinstance(document, tuple) else None
    return subtree if isinstance(subtree, tuple) else None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _iter_leaf_types(type_tree: tuple, prefix: str = "") -> Iterator[tuple[str, str]]:
    for name, field_type in type_tree:
        if isinstance(field_type, tuple):
            yield from _iter_leaf_types(field_type, f"{prefix}{name}.")
        else:
            yield prefix + name, _JSON_TYPES[field_type]
