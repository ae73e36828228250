"""Tests for the staged deputy file jobs, using Python's csv module as the reference."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from civiclake.functions.text import normal_name
from civiclake.plans.ingestion import staged_files
from civiclake.plans.schemas import DEPUTY_CONTRACT, DEPUTY_FIELDS, PROTECTED_COLUMNS
from tests.builders import write_tables
from tests.comparing import assert_rows_equal

HEADER = ";".join(DEPUTY_FIELDS)


def _make_csv_record(cpf="1", name="é"):
    return ";".join(["1", "uri", name, cpf, *["5"] * 28])


EDGE_CASE_FILES = {
    "1_sound.csv": f"{HEADER}\n{_make_csv_record(' -57.9 ')}\n{_make_csv_record('1.2.3-4', '?')}\n",
    "2_one_bad_record.csv": f"{HEADER}\n{_make_csv_record()}\n{_make_csv_record('57ª')}\n",
    "3_no_name.csv": f"{HEADER}\n{_make_csv_record(name='')}\n",
    "4_too_large.csv": f"{HEADER}\n{_make_csv_record(str(2**63))}\n",
    "5_clashing_names.csv": f"{HEADER};a.b;A b\n{_make_csv_record()}\n",
    "6_missing_column.csv": f"{HEADER.replace('sexo', 'sex')}\n{_make_csv_record()}\n",
    "7_padded_header.csv": f"{HEADER.replace('sexo', ' Sêxo ')}\r\n{_make_csv_record()}",
    "8_header_only.csv": f"{HEADER}\n",
}


@pytest.fixture(scope="module")
def files(sample_data):
    table = pq.read_table(sample_data / "sf0.1" / "deputy_csv_files.parquet")
    return {
        row["file_name"]: row["csv_text"] for row in table.to_pylist()
    } | EDGE_CASE_FILES


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory):
    rows = [{"file_name": name, "csv_text": text} for name, text in files.items()]
    return write_tables(tmp_path_factory.mktemp("staged"), deputy_csv_files=rows)


def _parse_csv(text):
    lines = [line for line in csv.reader(io.StringIO(text, ""), delimiter=";") if line]
    return (lines[0], lines[1:]) if lines else ([], [])


def _map_to_contract_fields(column_names, record):
    fields = dict(reversed(list(zip(column_names, record, strict=False))))
    return [fields.get(name) or None for name in DEPUTY_CONTRACT.names]


def _clean_text(text):
    return re.sub(r"[^\w\s]", "", normal_name(text, "upper", "keep", "keep")).strip()


def _load(field, text):
    """Coerce text to the field's type, raising ValueError if the file should be rejected."""
    if text is None:
        if field.nullable:
            return None
        raise ValueError(field.name)
    if field.data_type == "string":
        return text if field.name in PROTECTED_COLUMNS else _clean_text(text)
    numeric_match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", text)
    number = int(numeric_match[1] if numeric_match else _clean_text(text))
    if not -(2**63) <= number < 2**63:
        raise ValueError(field.name)
    return number


def test_records_are_read_unchanged(spark, files, data_dir):
    expected = [
        (
            name,
            *_map_to_contract_fields(
                [column.lower().replace(".", "_") for column in header], record
            ),
        )
        for name, (header, records) in zip(
            files, map(_parse_csv, files.values()), strict=True
        )
        for record in records
    ]
    assert_rows_equal(staged_files.read_staged_records(spark, data_dir), expected)


def test_loads_only_fully_valid_files(spark, files, data_dir):
    expected = []
    for name, text in files.items():
        header, records = _parse_csv(text)
        names = [normal_name(column) for column in header]
        if len(set(names)) < len(names) or not set(names) >= set(DEPUTY_CONTRACT.names):
            continue
        try:
            rows = [
                list(
                    map(
                        _load,
                        DEPUTY_CONTRACT.fields,
                        _map_to_contract_fields(names, row),
                    )
                )
                for row in records
            ]
        except ValueError:
            continue
        expected += [(*row, name, datetime(2026, 1, 1)) for row in rows]
    assert_rows_equal(staged_files.load_staged_deputies(spark, data_dir), expected)


def test_header_names_reports_normalized_names_and_collisions(spark, files, data_dir):
    n_files, n_collisions = Counter(), Counter()
    for header, _ in map(_parse_csv, files.values()):
        name_counts = Counter(map(normal_name, header))
        n_files.update(set(header) - {""})
        n_collisions.update(
            {name for name in header if name_counts[normal_name(name)] > 1}
        )
    expected = [
        (
            name,
            normal_name(name),
            normal_name(name, "upper", symbols="remove"),
            n,
            n_collisions[name],
        )
        for name, n in n_files.items()
    ]
    assert_rows_equal(staged_files.header_names(spark, data_dir), expected)


def test_loads_directory_and_quarantines_invalid_files(spark, lake, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, text in EDGE_CASE_FILES.items():
        (input_dir / name).write_bytes(text.encode())
    loaded_df = staged_files.load_staged_deputies(
        spark, "unused", lake.root, str(input_dir)
    )
    assert_rows_equal(
        loaded_df.select("cpf", "nomecivil"), [(-57, "E"), (1234, ""), (1, "E")]
    )
    quarantined_rows = lake.folder("quarantine", "deputy_files").read().collect()
    assert all(
        row.csv_text == EDGE_CASE_FILES[row.file_name] for row in quarantined_rows
    )
    assert {
        row.file_name: [tuple(reason) for reason in row.reasons]
        for row in quarantined_rows
    } == {
        "2_one_bad_record.csv": [("cpf", "coercible")],
        "3_no_name.csv": [("nomecivil", "not_null")],
        "4_too_large.csv": [("cpf", "coercible")],
        "5_clashing_names.csv": [("header", "distinct_names")],
        "6_missing_column.csv": [("sexo", "present")],
    }
