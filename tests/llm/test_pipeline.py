"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def _run(docs_df, data_dir):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(docs_df.sparkSession, str(data_dir)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    valid_rows = [
        (n, generate_text(n, 50), "en", ("books", "web")[n % 2])
        for n in range(100, 160)
    ]
    near_duplicate = (99, generate_text(101, 50) + " more")
    repetitive = (98, "the same five words again " * 9)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *valid_rows, near_duplicate, repetitive]
    )
    chunks = _run(with_conflicting_columns(docs_df), tmp_path)
    copy_counts = Counter(row.doc_id for row in chunks if row.piece == 0)

    assert not copy_counts.keys() & {1, 2, 3, 4, 10, 98, -6, 99}
    # Only the source with the very long document can meet its target; the others are upsampled 2x.
    assert all(copy_counts[doc_id] == 2 for doc_id in (5, 11, *range(101, 160, 2)))
    assert all(copy_counts[doc_id] in (1, 2) for doc_id in (2**62, *range(100, 160, 2)))
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in chunks
    )


def test_handles_empty_input(no_docs, tmp_path):
    assert _run(no_docs, tmp_path) == []
