"""Store web pages (``page_id``, ``url``, ``html``) as WARC records with deduplicated payloads.

The payload is the UTF-8 encoded HTML, or empty if null. Among pages that share a payload of at
least the minimum size, the one with the largest id is a ``response`` and the others are ``revisit``
records that refer to it. Null ids sort first. Every row produces a record; rows with the same id
and payload get the same record id and type.
"""

import gzip
import itertools
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import files, tables
from civiclake.llm.texts import Batches, map_batches
from civiclake.llm.warc import BLANK_LINE
from civiclake.operators.groups import with_group_aggregates

MIN_REVISIT_BYTES = 1000

# Defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write WARC files, each one gzip stream, to a new directory and return each ``path``."""
    output_dir = files.resolve_new_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with files.create_file(path) as file, gzip.GzipFile(
            "", "wb", 1, file, mtime=0
        ) as stream:
            for batch in itertools.chain([first_batch], batches):
                stream.write(
                    b"".join(
                        _build_record(date=date, **page) for page in batch.to_pylist()
                    )
                )
        yield pa.record_batch({"path": [path]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    join_key = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"), F.sha1(payload).alias("sha1")
    )
    keyed_pages = pages.select(join_key.alias("key"), "url", payload.alias("payload"))
    records = (
        keyed_pages.join(_find_revisits(keyed_pages, min_revisit_bytes), "key", "left")
        .select("key.*", "url", "payload", "original")
        .sortWithinPartitions("page_id", "sha1", "url")
    )
    return tables.stored(
        map_batches(records, write_archive, "path string"), "written-archives"
    )


def read_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by ``write_pages`` and read by ``warc.read_records``.

    A response's size and SHA-1 are computed from its payload. A revisit has a null ``html``; its
    size, SHA-1 and the page it ``refers_to`` come from its headers.
    """
    is_response = "headers['warc-type'] = 'response'"
    return records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if({is_response}, length(payload), bigint(http_headers['content-length']))"
        " AS payload_bytes",
        f"if({is_response}, sha1(payload), split_part(headers['warc-payload-digest'], ':', 2))"
        " AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        "headers['warc-target-uri'] AS url",
        f"if({is_response}, string(payload), NULL) AS html",
    )


def _find_revisits(keyed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, and its ``original`` page id."""
    candidates = (
        keyed_pages.filter(F.length("payload") >= min_bytes).select("key.*").distinct()
    )
    duplicates = with_group_aggregates(
        candidates,
        ["sha1"],
        having="n_pages > 1",
        n_pages="count(*)",
        original="max(page_id)",
    )
    revisits = duplicates.filter("NOT page_id <=> original")
    return tables.stored(
        revisits.selectExpr("struct(page_id, sha1) AS key", "original"), "revisits"
    )


def _build_record(
    page_id: int | None,
    sha1: str,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    content = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    warc_headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page_id,
    }
    if original is not None:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1),
            "Refers-To-Page-ID": original,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content),
    }
    return _format_headers("WARC/1.1", warc_headers) + content + BLANK_LINE


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}').urn}>"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE
