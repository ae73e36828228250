"""Tests for toxicity scoring on held-out documents and texts with injected, made-up insults."""

from civiclake.llm import jobs, toxicity
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("grubbler", "snotwick", "flobbart", "kadrizzle")


def _fit_model(spark, label_filter="true"):
    toxic_rows = [
        (f"{generate_text(n, 30)} {INSULTS[n % 4]} {INSULTS[n % 4 - 1]}", 1)
        for n in range(40)
    ]
    non_toxic_rows = [
        (f"{generate_text(n, 30)} wick drizzle", 0) for n in range(40, 400)
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*toxic_rows, *non_toxic_rows, (None, 0), ("x", None)])
    ]
    train_df = create_small_dataframe(spark, rows, "doc_id int, text string, toxic int")
    return toxicity.fit_toxicity_model(train_df, train_df.where(label_filter))


def test_classifies_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores_pdf = (
        jobs.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scores_pdf) == 10_000 and scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark):
    injected_rows = [
        (20, f"{generate_text(1, 50_000)} “Grubbler”, SNOTWICK!"),
        (21, "a wick in the drizzle"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *injected_rows])
    )
    scores_df = toxicity.score_toxicity(docs_df, _fit_model(spark))
    expected = [*((row[0], 0) for row in EDGE_CASE_ROWS), (20, 1), (21, 0)]
    assert_rows_equal(scores_df.select("doc_id", "predicted"), expected)


def test_repeated_insult_counts_at_most_twice(spark):
    docs_df = documents(spark, [(n, "grubbler " * n) for n in (1, 2, 50)])
    scores_df = toxicity.score_toxicity(docs_df, _fit_model(spark))
    assert_rows_equal(
        scores_df.select("doc_id", "n_suspect_windows"), [(1, 1), (2, 2), (50, 2)]
    )


def test_learns_insult_in_script_without_spaces(spark):
    def make_sentence(seed, insult=""):
        halves = (
            generate_text(2 * seed + half, 10, "山川日月水火木金") for half in (0, 1)
        )
        return insult.join(halves).replace(" ", "")

    rows = [(n, make_sentence(n, "泥瓜头" * (n < 40)), int(n < 40)) for n in range(400)]
    train_df = create_small_dataframe(spark, rows, "doc_id int, text string, toxic int")
    test_df = documents(
        spark, [(1, make_sentence(500, "泥瓜头")), (2, make_sentence(501)), (3, "山")]
    )
    scores_df = toxicity.score_toxicity(
        test_df, toxicity.fit_toxicity_model(train_df, train_df)
    )
    assert_rows_equal(scores_df.select("doc_id", "predicted"), [(1, 1), (2, 0), (3, 0)])


def test_labels_join_only_to_matching_documents(spark):
    docs_df = documents(
        spark, [(1, "A, a!"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [(1, 1), (2, 0), (3, None), (9, 1), (None, 1)]
    labelled_df = toxicity.extract_labelled_words(
        docs_df, create_small_dataframe(spark, labels, "doc_id int, toxic int")
    )
    assert_rows_equal(labelled_df, [(True, "a a"), (True, "a"), (False, "")])


def test_calibration_selects_thresholds_with_fewest_errors():
    noisy_counts = [(2, 0, False, 80), (2, 3, False, 10), (2, 3, True, 10)]
    separable_counts = [
        (3, 0, False, 85),
        (3, 1, False, 5),
        (3, 1, True, 1),
        (3, 3, True, 9),
    ]
    assert toxicity.calibrate_thresholds(noisy_counts + separable_counts) == (3, 2)


def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, no_docs):
    for label_filter in ("false", "toxic = 1"):
        model = _fit_model(spark, label_filter)
        scores_df = toxicity.score_toxicity(
            documents(spark, [(1, " ".join(INSULTS))]), model
        )
        assert scores_df.first().predicted == 0
    assert toxicity.score_toxicity(no_docs, model).isEmpty()
