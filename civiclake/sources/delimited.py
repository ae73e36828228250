"""Read and write semicolon-delimited UTF-8 CSV with a header and quotes escaped by doubling."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from civiclake.functions.lists import print_list
from civiclake.functions.quoting import literal, literal_array, quote
from civiclake.operators.columns import with_pushdown_barrier, map_columns
from civiclake.session import repartition_for_fanout
from civiclake.sources.versions import FileFormat, VersionedDataset

CSV = FileFormat(
    "csv",
    {
        "sep": ";",
        "header": True,
        "escape": '"',
        "multiLine": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        # Fail on a header mismatch instead of mapping the file's columns by position.
        "enforceSchema": False,
    },
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^;\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = literal(rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)")
_FIELD_AFTER_SEPARATOR_PATTERN = literal(rf";((?:{_QUOTED_PATTERN})?+[^;]*+)")
_OUTER_QUOTES_PATTERN = literal(r'\A"((?:[^"]++|"")*+)"')
_BYTE_ORDER_MARK = literal("\N{ZERO WIDTH NO-BREAK SPACE}")
_TEXT_WITHOUT_BOM = f"trim(LEADING {_BYTE_ORDER_MARK} FROM csv_text)"


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV export at ``path`` and return the new version's directory.

    Arrays are serialized as list strings. Empty strings and nulls both become empty fields.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    flat_df = map_columns(
        df, lambda column: print_list(f"cast({column} AS array<string>)"), array_columns
    )
    return VersionedDataset(df.sparkSession, path, file_format=CSV).replace(flat_df)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read a CSV file, a directory of files with the same header, or an export's current version.

    A value that does not match the schema fails the read. Without a schema, types are inferred in
    an extra pass if ``infer_types`` is set; otherwise all columns are strings.
    """
    is_export = bool(VersionedDataset(spark, path).current_paths())

    def load(read_schema: StructType | str | None, **options: str | bool) -> DataFrame:
        file_format = FileFormat(CSV.name, {**CSV.options, **options})
        return VersionedDataset(spark, path, read_schema, file_format).read(
            None if is_export else [path]
        )

    if schema is not None:
        return load(schema, mode="FAILFAST")
    df = load(None, inferSchema=infer_types)
    first_field, *other_fields = df.schema
    if first_field.name != "_c0":
        return df
    # Spark calls an unnamed index column _c0, which then fails its own header validation.
    source_schema = StructType([StructField("", first_field.dataType), *other_fields])
    return load(source_schema).toDF(*df.columns)


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its ``header``, parsed from the first non-blank line."""
    first_record = f"regexp_substr({_TEXT_WITHOUT_BOM}, {_RECORD_PATTERN})"
    return with_pushdown_barrier(files_df, header=_split_fields(first_record)).select(
        "file_name", "header"
    )


def read_by_header(
    files_df: DataFrame, columns: Sequence[str], normalize: Callable[[str], str]
) -> DataFrame:
    """Parse records from CSV files (``file_name``, ``csv_text``) whose headers differ.

    Spark's reader requires the same header in all files. This maps each file's fields by its own
    header names after applying ``normalize``; for duplicate names, the first is used. Missing and
    empty fields are null. Each row also has its file's ``missing_columns``, ``repeats_names`` (the
    header has duplicates) and ``has_record`` (false on the placeholder row of a file with no records).
    """
    lines_df = files_df.selectExpr(
        "file_name", f"{_split_records(_TEXT_WITHOUT_BOM)} AS lines"
    )
    header_expr = (
        f"transform({_split_fields('get(lines, 0)')}, name -> {normalize('name')})"
    )
    with_header_df = with_pushdown_barrier(
        lines_df, header=f"coalesce({header_expr}, array())"
    )
    expected_columns = literal_array(columns)
    mapped_df = with_pushdown_barrier(
        with_header_df,
        places=f"""if(header = {expected_columns}, sequence(0, {len(columns) - 1}),
                      transform({expected_columns}, name -> int(array_position(header, name)) - 1))""",
        missing_columns=f"array_except({expected_columns}, header)",
        repeats_names="size(array_distinct(header)) < size(header)",
    )
    records_df = mapped_df.selectExpr(
        "* EXCEPT (lines, header)",
        "explode_outer(slice(lines, 2, size(lines))) AS record",
    )
    return with_pushdown_barrier(
        repartition_for_fanout(records_df), fields=_split_fields("record")
    ).selectExpr(
        "file_name",
        "missing_columns",
        "repeats_names",
        "record IS NOT NULL AS has_record",
        *(
            f"nullif(get(fields, get(places, {index})), '') AS {quote(name)}"
            for index, name in enumerate(columns)
        ),
    )


def _split_records(text: str) -> str:
    """Build SQL that splits CSV text into an array of records, skipping blank lines.

    Text without quotes or carriage returns uses a simple split instead of the record regex.
    """
    is_plain = f"""NOT contains({text}, '"') AND NOT contains({text}, '\\r')"""
    lines = f"array_remove(split({text}, '\\n'), '')"
    return f"if({is_plain}, {lines}, regexp_extract_all({text}, {_RECORD_PATTERN}))"


def _split_fields(record: str) -> str:
    """Build SQL that splits a record into an array of unquoted fields."""
    fields = (
        f"regexp_extract_all(concat(';', {record}), {_FIELD_AFTER_SEPARATOR_PATTERN})"
    )
    unquoted = (
        f"""replace(regexp_replace(field, {_OUTER_QUOTES_PATTERN}, '$1'), '""', '"')"""
    )
    values = f"""transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({record}, '"'), {values}, split({record}, ';'))"""
