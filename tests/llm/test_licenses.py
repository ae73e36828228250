"""Tests comparing the phrase scan and the filtered template join with brute-force results."""

import random
import re

import pytest

from civiclake.llm import jobs, licenses
from civiclake.llm.license_notices import PHRASES
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def _expected_phrase_report(doc_id, text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_sample_matches_expected_phrases_and_labels(spark, sample_data, data_dir):
    rows = read_sample_rows(sample_data)
    result_df = jobs.license_findings(spark, data_dir)
    expected_reports = [
        _expected_phrase_report(row["doc_id"], row["text"]) for row in rows
    ]
    assert_rows_equal(result_df.drop("labels", "score"), expected_reports)
    notices = {"Apache License": "apache-2", "All rights": "all-rights-reserved"}
    notices |= {"BY-NC": "cc-by-nc", "General Public": "gpl-3", "MIT License": "mit"}
    expected_labels = [
        (
            row["doc_id"],
            ",".join(sorted(notices[key] for key in notices if key in row["text"])),
        )
        for row in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "labels"), expected_labels)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "CC.\nBY_NC cc-by-nc écc by nc UNDER the\n\nMIT license"),
    ]
    result_df = licenses.scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [_expected_phrase_report(*row[:2]) for row in rows],
    )
    assert_rows_equal(
        result_df.filter("score > 0").select("doc_id", "labels"), [(20, "cc-by-nc,mit")]
    )


def test_detects_reworded_wrapped_and_embedded_notices_but_not_scattered_words(spark):
    reworded_notice = (
        "Permission is granted, free of charge, to any person obtaining a copy\n"
        "# of this software and the associated documentation files"
    )
    embedded_texts = [
        f"{generate_text(1, n)} {reworded_notice} {generate_text(2, 90)}"
        for n in range(0, 70, 7)
    ]
    labels_by_text = {
        "under the terms of version 3 of the GNU Lesser General Public License": "lgpl-3",
        "CC BY-SA 4.0.\nPhotos: CC BY 4.0": "cc-by,cc-by-sa",
        f"All {generate_text(3, 70)} rights {generate_text(4, 70)} reserved": "",
    }
    result_df = licenses.scan_licenses(
        documents(spark, enumerate([*embedded_texts, *labels_by_text]))
    ).sort("doc_id")
    assert [row.labels for row in result_df.collect()] == ["mit"] * len(
        embedded_texts
    ) + list(labels_by_text.values())
    assert 0.9 <= result_df.first().score < 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_template_join_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    templates = [
        set(range(30)),
        *(set(rng.sample(range(30), n)) for n in (1, 3, 5, 10, 10, 20)),
    ]
    blocks = [(n, 0, rng.sample(range(30), rng.randrange(28))) for n in range(400)]
    blocks_df = create_small_dataframe(
        spark, blocks, "row_id bigint, block int, tokens array<int>"
    )
    expected = [
        (row_id, template_id, containment)
        for row_id, _, tokens in blocks
        for template_id, template in enumerate(templates)
        if (containment := len(template & set(tokens)) / len(template)) >= threshold
    ]
    result_df = licenses.join_templates(blocks_df, templates, threshold)
    assert_rows_equal(result_df.select("row_id", "template", "containment"), expected)


def test_handles_empty_input(no_docs):
    assert licenses.scan_licenses(no_docs).isEmpty()
