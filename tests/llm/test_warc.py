"""Tests for writing, normalising and reading WARC archives. Pages and corruption are synthetic."""

import gzip
import hashlib
import json

import pytest

from civiclake.llm import jobs, page_archives, warc
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, read_sample_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def _make_warc_record(record_type, content):
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        len(content),
        content,
    )


def _expected_report_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def _round_trip(pages_df, base_dir):
    archives_df = page_archives.write_pages(pages_df, f"{base_dir}/whole")
    indexed_dir = f"{base_dir}/indexed"
    warc.normalise_archives(archives_df, indexed_dir)
    index_df = warc.read_index(pages_df.sparkSession, indexed_dir)
    return page_archives.read_pages(warc.read_records(index_df, indexed_dir))


def test_sample_pages_round_trip(spark, sample_data, data_dir):
    expected = [
        _expected_report_row(row["page_id"], row["html"])
        for row in read_sample_rows(sample_data, "pages")
    ]
    assert_rows_equal(jobs.archived_pages(spark, data_dir).drop("url"), expected)


def test_edge_case_pages_and_revisit_records_round_trip(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 200_000)
    embedded_record = "\r\n\r\n" + _make_warc_record(b"response", b"\0").decode()
    pages = [
        *((page_id, None, large) for page_id in (None, -1, 7, 7, 3)),
        *(
            (page_id, "http://a.example/ü b\r\nWARC-Type: x", small)
            for page_id in (10, 11)
        ),
        *((20, "", None), (21, "", ""), (22, "", huge), (None, "", embedded_record)),
    ]
    pages_df = create_small_dataframe(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS payload", "3 AS sha1"
    )
    result_df = _round_trip(pages_df, tmp_path / "50% of São João")
    expected = [
        _expected_report_row(n, html, 7 if html == large and n != 7 else None)
        for n, _, html in pages
    ]
    assert_rows_equal(result_df.drop("url", "html"), expected)
    assert {row.html for row in result_df.collect()} == {
        None,
        "",
        large,
        small,
        huge,
        embedded_record,
    }


def test_normalises_external_archive_to_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        _make_warc_record(b"warcinfo", b""),
        _make_warc_record(b"resource", bytes(range(256)) * 9000),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    archives_df = warc.list_archives(spark, str(tmp_path))
    output_dir = tmp_path / "indexed"
    manifest = warc.normalise_archives(archives_df, str(output_dir)).first()
    content = (output_dir / manifest.archive).read_bytes()
    index_entries = map(
        json.loads, (output_dir / f"{manifest.archive}.idx").read_text().splitlines()
    )
    assert [
        gzip.decompress(content[e["offset"] :][: e["size"]]) for e in index_entries
    ] == records
    assert gzip.decompress(content) == b"".join(records)

    resource_index_df = warc.read_index(spark, str(output_dir)).filter(
        "record_type = 'resource'"
    )
    (record,) = warc.read_records(resource_index_df, str(output_dir)).collect()
    assert record.payload == bytes(range(256)) * 9000
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, str(output_dir))


def test_truncated_archive_raises_with_file_name_and_leaves_no_readable_output(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(_make_warc_record(b"resource", b"abcdefgh")[:-8])
    )
    output_dir = str(tmp_path / "indexed")
    with pytest.raises(Exception, match="cut.warc.gz is no sound WARC archive"):
        warc.normalise_archives(warc.list_archives(spark, str(tmp_path)), output_dir)
    with pytest.raises(FileNotFoundError):
        warc.read_records(warc.read_index(spark, output_dir), output_dir)


def test_handles_empty_input(spark, tmp_path):
    assert _round_trip(
        create_small_dataframe(spark, [], PAGE_SCHEMA), tmp_path
    ).isEmpty()
