"""Tests for reading and writing delimited text and JSON files."""

import csv
import io
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.session import create_small_dataframe
from civiclake.sources.delimited import read_by_header, read_csv, write_csv
from civiclake.sources.files import read_text_files, add_file_key
from civiclake.sources.json_documents import read_json_list, read_json_object
from tests.comparing import assert_rows_equal

FILE_SCHEMA = "file_name string, csv_text string"
cells = st.text(st.sampled_from('a0é #;"\\\r\n\t'), max_size=6)
records = st.lists(st.tuples(cells, cells, cells), min_size=20, max_size=20)
quoting_modes = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def _blanks_to_nulls(rows):
    return [[cell or None for cell in row] for row in rows]


def _parse_by_header(spark, *texts):
    files_df = create_small_dataframe(
        spark, [(str(index), text) for index, text in enumerate(texts)], FILE_SCHEMA
    )
    parsed_df = read_by_header(files_df, ["a", "b", "c"], lambda name: f"lower({name})")
    return parsed_df.filter("has_record").select("a", "b", "c")


@fast_settings
@given(records)
def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path_factory, values):
    df = create_small_dataframe(spark, values, "a string, b string, c string")
    export_dir = str(tmp_path_factory.mktemp("export"))
    output_path = Path(write_csv(df, export_dir))
    assert_rows_equal(read_csv(spark, export_dir, df.schema), _blanks_to_nulls(values))
    python_rows = []
    for part_file in output_path.glob("*.csv"):
        header, *lines = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), ""), delimiter=";"
        )
        assert header == ["a", "b", "c"]
        python_rows += lines
    assert_rows_equal(python_rows, values)


def test_write_csv_replaces_previous_export_and_serializes_arrays(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path))
    write_csv(spark.sql("SELECT 7 AS id, array('x', 'y') AS links"), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path)), [(7, "['x', 'y']")])


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b;a\n1;2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "typo.csv").write_text("a;b\n1;2x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


@fast_settings
@given(records, quoting_modes, st.sampled_from(["\n", "\r\n"]))
def test_parses_records_across_quoting_modes_and_line_endings(
    spark, values, quoting, line_end
):
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator=line_end)
    writer.writerows([("a", "b", "c"), *values])
    assert_rows_equal(
        _parse_by_header(spark, buffer.getvalue()), _blanks_to_nulls(values)
    )


def test_columns_are_mapped_by_header_per_file(spark):
    actual_df = _parse_by_header(
        spark,
        "\r\n\nC;x;A;a\n\n 3 ;9;NA;ignored;surplus\r\n\r\n007\n;;\n",
        '\N{ZERO WIDTH NO-BREAK SPACE}b;c\n5" tall;null',
        "a;b\n",
        "",
    )
    assert_rows_equal(
        actual_df,
        [
            ("NA", None, " 3 "),
            (None, None, "007"),
            (None, None, None),
            (None, '5" tall', "null"),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'a;"\n' * 100_000
    assert_rows_equal(
        _parse_by_header(spark, 'a\n"' + long_value.replace('"', '""') + '"'),
        [(long_value, None, None)],
    )


def test_reads_all_data_files_in_directory_with_base_names(spark, tmp_path):
    input_dir = tmp_path / "12 files"
    input_dir.mkdir()
    files = {"007_a (cópia+1) 50%.csv": "a\r\nb", "old_7.csv": "\n", "8 blank.csv": ""}
    files |= {"_2_deputado.csv": "é", ".3_deputado.csv": "b"}
    for name, text in (files | {"_SUCCESS": "", ".old_7.csv.crc": "crc"}).items():
        (input_dir / name).write_bytes(text.encode())
    actual_df = add_file_key(read_text_files(spark, str(input_dir)))
    assert_rows_equal(
        actual_df, zip(files, [7, None, 8, None, None], files.values(), strict=True)
    )


@pytest.fixture
def json_folder(tmp_path):
    def write_documents(*documents):
        for index, document in enumerate(documents):
            (tmp_path / f"{index}.json").write_text(json.dumps(document, indent=4))
        # Simulate a truncated response body.
        (tmp_path / "broken.json").write_text('{"dados": [{"id": 9}')
        return str(tmp_path)

    return write_documents


@pytest.mark.parametrize("schema", [None, "id bigint, office struct<room: bigint>"])
def test_read_json_list_returns_one_row_per_object(spark, json_folder, schema):
    input_dir = json_folder(
        {"dados": [{"id": 1, "office": {"room": 2}}, None, {}]}, {"status": 404}
    )
    actual_df = read_json_list(spark, input_dir, "dados", schema).select(
        "file_name", "id", "office.room"
    )
    assert_rows_equal(actual_df, [("0.json", 1, 2), ("0.json", None, None)])
    assert read_json_list(spark, input_dir, "absent", schema).count() == 0


@pytest.mark.parametrize(
    "schema", [None, "links array<string>, office struct<room: bigint>"]
)
def test_read_json_object_returns_one_flattened_row(spark, json_folder, schema):
    input_dir = json_folder(
        {"dados": {"links": ["é"], "office": {"room": 2}}}, {"status": 404}
    )
    actual_df = read_json_object(spark, input_dir, "dados", schema)
    assert actual_df.columns == ["file_name", "links", "office.room"]
    assert_rows_equal(actual_df, [("0.json", ["é"], 2)])
    assert read_json_object(spark, input_dir, "status", schema).count() == 0


def test_read_json_object_skips_non_object_documents(spark, json_folder):
    input_dir = json_folder({"id": 1}, [{"id": 2}], 3)
    assert_rows_equal(
        read_json_object(spark, input_dir, schema="id bigint"), [("0.json", 1)]
    )
