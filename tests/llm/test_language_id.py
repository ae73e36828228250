"""Tests for language identification: codewords, decoding and accuracy on held-out documents."""

import itertools

import numpy as np
import pytest

from civiclake.llm import jobs, language_id
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_corrects_single_bit_errors_and_gives_ties_low_confidence(n_languages):
    codewords = language_id.make_codewords(n_languages)
    weights = np.ones(codewords.shape)
    for language, bit in np.ndindex(codewords.shape):
        bits = codewords[language].copy()
        bits[bit] *= -1
        assert language_id.decode_bits(bits, codewords, weights)[0] == language
    assert (
        language_id.decode_bits(codewords[:2].mean(axis=0), codewords, weights)[1]
        <= 0.5
    )


def test_identifies_held_out_sample_documents(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        jobs.document_languages(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_identifies_many_languages_from_few_examples(spark):
    syllable_pool = [
        "".join(pair) for pair in itertools.product("bdgklmnprstжλ", "aeiouя")
    ]
    rng = np.random.default_rng(0)
    syllables = {
        f"l{n}": rng.choice(syllable_pool, 12, replace=False).tolist()
        for n in range(12)
    }

    def make_corpus(seeds):
        cases = enumerate(itertools.product(syllables, seeds))
        return [
            (n, generate_text(seed, 40, syllables[lang]), lang)
            for n, (lang, seed) in cases
        ]

    model = language_id.fit_language_model(documents(spark, make_corpus(range(8))))
    held_out_rows = make_corpus(range(8, 12))
    result_df = language_id.identify_languages(documents(spark, held_out_rows), model)
    assert_rows_equal(
        result_df.drop("score"), [(n, lang, False) for n, _, lang in held_out_rows]
    )


def test_handles_edge_case_rows(odd_docs):
    predictions = language_id.identify_languages(
        odd_docs, language_id.fit_language_model(odd_docs)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        assert row.lang_pred in (
            ["und"] if row.doc_id in (1, 2, 3, 4) else ["de", "en", "fr"]
        )
        assert 0 <= row.score <= 1


def test_handles_single_language_or_empty_training_set(spark, no_docs):
    docs = documents(spark, [(1, "words")])
    for training_df, expected in (
        (docs, (1, "en", 1.0, False)),
        (no_docs, (1, "und", 0.0, True)),
    ):
        model = language_id.fit_language_model(training_df)
        assert_rows_equal(language_id.identify_languages(docs, model), [expected])
        assert language_id.identify_languages(no_docs, model).isEmpty()
