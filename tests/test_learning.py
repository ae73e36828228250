"""Tests for the ML jobs, using brute-force references, simple baselines and injected anomalies."""

import random
from datetime import date

import numpy as np
import pytest

from civiclake.plans.current import build_radar_series
from civiclake.plans.expected_sql import RADAR_SERIES
from civiclake.plans.inputs import read_input
from civiclake.plans.learning.anomalies import (
    alignment_anomalies,
    screen_unchecked_loads,
)
from civiclake.plans.learning.forecast import forecast_next_quarter
from civiclake.plans.learning.likeness import (
    alignment_blocs,
    assign_blocs,
    predict_party,
    similar_deputies,
)
from tests.builders import day, link, raw_deputy, raw_alignment_row, write_tables
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def matrix(data_dir):
    """Return alignment percentages pivoted to one row per radar id and one column per quarter."""
    series_pdf = run_sql(f"FROM {RADAR_SERIES}", data_dir).to_pandas()
    return series_pdf.pivot(
        index="id", columns="trimestre", values="perc_governismo_trimestre"
    )


def _to_imputed_vectors(matrix):
    return matrix.T.fillna(matrix.mean(axis=1)).T.to_numpy()


def _write_chamber_tables(output_dir, percentages, parties=None, extra_rows=()):
    """Write input tables where deputy n has radar id 1000 + n and the n-th list of percentages."""
    return write_tables(
        output_dir,
        alignment_raw=[
            *(
                raw_alignment_row(1000 + key, quarter, value)
                for key, values in enumerate(percentages)
                for quarter, value in enumerate(values)
            ),
            *extra_rows,
        ],
        crosswalk_raw=[link(1000 + key, key) for key in range(len(percentages))],
        deputies_raw=[
            raw_deputy(key, party) for key, party in enumerate(parties or [])
        ],
    )


def _make_two_party_data(n_deputies=40):
    rng = random.Random(2)
    parties = ["PA", "PB"] * (n_deputies // 2)
    party_means = {"PA": 80, "PB": 30}
    return [
        [party_means[party] + rng.uniform(-5, 5) for _ in range(8)] for party in parties
    ], parties


def test_similar_deputies_are_within_distance_bound(spark, data_dir, matrix):
    result_pdf = (
        similar_deputies(spark, data_dir)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    assert result_pdf.neighbour_rank.tolist() == [1, 2, 3, 4, 5] * len(matrix)
    vectors = _to_imputed_vectors(matrix)
    neighbours = matrix.index.get_indexer(result_pdf.neighbour_id).reshape(-1, 5)
    for index, actual_distances in enumerate(
        result_pdf.distance.to_numpy().reshape(-1, 5)
    ):
        distances = np.linalg.norm(vectors - vectors[index], axis=1)
        assert len({index, *neighbours[index]}) == 6
        assert np.allclose(actual_distances, distances[neighbours[index]])
        assert (actual_distances <= 1.2 * np.sort(distances)[1:6] + 1).all()


def test_blocs_are_compact_ordered_and_persisted(spark, data_dir, matrix, lake):
    result_pdf = (
        alignment_blocs(spark, data_dir, lake.root).toPandas().sort_values("id")
    )
    assert result_pdf.n_quarters.tolist() == matrix.count(axis=1).tolist()
    assert np.allclose(result_pdf.mean_perc, matrix.mean(axis=1))
    assert result_pdf.groupby("bloc").mean_perc.mean().is_monotonic_decreasing

    vectors = _to_imputed_vectors(matrix)
    blocs = result_pdf.bloc.to_numpy() - 1
    centroids = np.stack([vectors[blocs == bloc].mean(axis=0) for bloc in range(4)])
    nearest = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == blocs).mean() >= 0.99
    quartiles = np.array_split(vectors[result_pdf.mean_perc.argsort()], 4)
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )
    assert ((vectors - centroids[blocs]) ** 2).sum() <= baseline_inertia

    centroids_df = lake.folder("models", "bloc_means").read()
    assert np.allclose(
        centroids_df.sort("bloc", "trimestre").toPandas().mean_perc, centroids.ravel()
    )
    assigned_df = assign_blocs(
        build_radar_series(read_input(spark, data_dir, "alignment_raw")), centroids_df
    )
    assert_rows_equal(
        assigned_df, zip(result_pdf.id.tolist(), (nearest + 1).tolist(), strict=True)
    )


@pytest.mark.parametrize(
    "distinct",
    [
        [[50.0, 50.0]],
        [[50.0, 50.0], [90.0, None]],
        [[50.0, 50.0], [49.0, 51.0], [0.0, 100.0], [100.0, 0.0]],
    ],
)
def test_duplicate_vectors_do_not_produce_empty_blocs(spark, tmp_path, distinct):
    result_df = alignment_blocs(
        spark, _write_chamber_tables(tmp_path, distinct + distinct[:1] * 400)
    ).sort("id")
    blocs = [row.bloc for row in result_df.collect()]
    assert sorted(blocs[: len(distinct)]) == list(range(1, len(distinct) + 1))
    assert set(blocs[len(distinct) :]) == {blocs[0]}


def test_forecast_beats_last_value_baseline(spark, data_dir, matrix, lake):
    result_pdf = (
        forecast_next_quarter(spark, data_dir, lake.root).toPandas().sort_values("id")
    )
    previous = matrix.iloc[:, :-1].ffill(axis=1).iloc[:, -1].dropna()
    assert result_pdf.id.tolist() == previous.index.tolist()
    assert result_pdf.previous_perc.tolist() == previous.tolist()
    assert np.array_equal(
        result_pdf.actual_perc, matrix.iloc[:, -1][result_pdf.id], equal_nan=True
    )
    assert set(result_pdf.trimestre) == {matrix.columns[-1]}
    assert result_pdf.predicted_perc.between(0, 100).all()

    model = lake.folder("models", "forecast").read().first()
    assert model.rmse**2 == pytest.approx(
        ((result_pdf.predicted_perc - result_pdf.actual_perc) ** 2).mean()
    )
    assert model.rmse < 0.9 * model.last_value_rmse


def test_forecast_has_no_leakage_from_holdout_quarter(spark, tmp_path):
    percentages, _ = _make_two_party_data()
    perturbed = [
        [*values[:-1], 0.0 if key % 3 else None]
        for key, values in enumerate(percentages)
    ]
    original_forecast, perturbed_forecast = (
        to_sorted_rows(
            forecast_next_quarter(spark, input_dir).select("id", "predicted_perc")
        )
        for input_dir in (
            _write_chamber_tables(tmp_path / "a", percentages),
            _write_chamber_tables(tmp_path / "b", perturbed),
        )
    )
    assert original_forecast == perturbed_forecast


def test_forecast_falls_back_to_last_value_without_history(spark, tmp_path):
    result_df = forecast_next_quarter(
        spark, _write_chamber_tables(tmp_path, [[10.0, 90.0], [20.0], [None, 5.0]])
    )
    quarter = date(2023, 4, 1)
    assert_rows_equal(
        result_df, [(1000, quarter, 10, 90, 10.0), (1001, quarter, 20, None, 20.0)]
    )


def test_party_prediction_beats_majority_class_baseline(spark, data_dir, lake):
    result_pdf = predict_party(spark, data_dir, lake.root).toPandas()
    labelled_pdf = result_pdf.dropna()
    assert set(result_pdf.predicted_party) <= set(labelled_pdf.partido_atual)
    accuracy = (labelled_pdf.predicted_party == labelled_pdf.partido_atual).mean()
    assert (
        accuracy > labelled_pdf.partido_atual.value_counts(normalize=True).max() + 0.2
    )
    accuracy_df = lake.folder("models", "party_accuracy").read()
    assert accuracy_df.count() == labelled_pdf.partido_atual.nunique() + 1
    assert accuracy_df.where("partido_atual IS NULL").first().accuracy == pytest.approx(
        accuracy
    )


def test_party_prediction_excludes_own_label(spark, tmp_path):
    percentages, parties = _make_two_party_data()
    percentages[0], parties[0], parties[1], parties[2] = (
        [100.0] * 8,
        "ONLY MEMBER",
        None,
        "PB",
    )
    result_df = predict_party(
        spark, _write_chamber_tables(tmp_path, percentages, parties)
    )
    assert [row.predicted_party for row in result_df.sort("id").collect()] == [
        "PA",
        "PB",
    ] * 20


@pytest.mark.parametrize("job", [alignment_blocs, forecast_next_quarter, predict_party])
def test_model_results_do_not_depend_on_partitioning(spark, sample_data, request, job):
    data_dir = str(sample_data / "sf0.01")
    expected = to_sorted_rows(job(spark, data_dir))
    request.getfixturevalue("as_on_a_cluster")
    assert to_sorted_rows(job(spark, data_dir)) == expected


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, tmp_path):
    percentages, parties = _make_two_party_data(200)
    percentages[0][4] = 5.0
    percentages[2][4:] = percentages[1][4:]
    revisions = [
        raw_alignment_row(1000 + key, 7, values[7] - (60 if key == 4 else 1), loaded=-1)
        for key, values in enumerate(percentages)
    ]
    corrupt_load = [
        raw_alignment_row(1000 + key, 0, 250.0, loaded=9) for key in range(30)
    ]
    input_dir = _write_chamber_tables(
        tmp_path, percentages, parties, revisions + corrupt_load
    )
    assert_rows_equal(
        alignment_anomalies(spark, input_dir).drop("observed", "expected", "score"),
        [
            ("unusual_quarter", 0, None, date(2024, 1, 1), "load.json", day(0)),
            ("unusual_revision", None, 1004, date(2024, 10, 1), "load.json", day(0)),
            ("unusual_load", None, None, None, "load.json", day(9)),
        ],
    )


def test_systematically_corrupt_loads_are_flagged_and_clean_loads_are_not(
    spark, tmp_path
):
    # Synthetic faults: which of the four loads to corrupt, and the transform to apply.
    faults = {
        "scaled": (3, lambda value: value / 100),
        "inverted": (1, lambda value: 100 - value),
        "shifted": (0, lambda value: max(value - 30, 0.0)),
        "honest": (None, None),
    }
    rng = random.Random(4)
    percentages = _make_two_party_data(50)[0]
    rows = [
        raw_alignment_row(
            100 * page + key,
            quarter,
            corrupt(value) if load == corrupt_load else value + rng.uniform(-2, 2),
            loaded=load,
            arquivo_origem=f"{name}-{load}",
        )
        for page, (name, (corrupt_load, corrupt)) in enumerate(faults.items())
        for load in range(4)
        for key, values in enumerate(percentages)
        for quarter, value in enumerate(values)
    ]
    input_dir = write_tables(tmp_path, alignment_raw=rows, alignment_unchecked=rows)
    corrupt_files = [("scaled-3",), ("inverted-1",), ("shifted-0",)]
    findings = set(
        alignment_anomalies(spark, input_dir)
        .select("finding", "arquivo_origem")
        .collect()
    )
    assert_rows_equal(
        [(name,) for finding, name in findings if finding == "contradicted_load"],
        corrupt_files,
    )
    assert not any(name.startswith("honest") for _, name in findings)
    flagged_df = screen_unchecked_loads(spark, input_dir).where(
        "verdict != 'plausible'"
    )
    assert_rows_equal(flagged_df.select("arquivo_origem"), corrupt_files)
