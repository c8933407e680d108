"""Tests for exact metrics against pairwise counting, and approximations against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from taxonrisk.domain import SPECIES_KEY
from taxonrisk.operators import metrics, sightings
from taxonrisk.queries import features, scores
from tests.support import assert_same_rows, make_df, pairwise_auc

SCORES_SCHEMA = "model string, threatened int, probability double"


def make_edge_case_scores(size: int) -> dict[str, list[tuple[int, float]]]:
    rng = np.random.default_rng(8)
    labels = (rng.random(size) < 0.3).astype(int)
    signal = (rng.random(size) + labels * 0.4) / 1.4
    probabilities = {
        "spread": signal,
        "clustered": 0.5 + signal * 1e-12,
        "tied": signal.round(1),
        "constant": np.full(size, 0.3),
        "signed zeros": np.where(labels, 0.0, -0.0),
    }
    scores_by_model = {
        name: list(zip(labels.tolist(), values.tolist()))
        for name, values in probabilities.items()
    }
    return scores_by_model | {
        "one label": [(1, 0.2)] * 3,
        "tiny": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
    }


def make_scores_df(scores_by_model):
    return make_df(
        SCORES_SCHEMA,
        [(name, *score) for name, rows in scores_by_model.items() for score in rows],
    )


def test_roc_auc_matches_pairwise_reference():
    scores_by_model = make_edge_case_scores(1500)
    expected = [(name, pairwise_auc(rows)) for name, rows in scores_by_model.items()]
    assert_same_rows(
        metrics.evaluate(make_scores_df(scores_by_model)).select("model", "roc_auc"),
        expected,
    )


def test_approx_roc_auc_is_within_tolerance_on_edge_case_scores():
    scores_df = make_scores_df(make_edge_case_scores(60_000))
    exact_df = metrics.evaluate(scores_df).select(
        "model", "n_positive", "n_negative", "roc_auc"
    )
    approx = sorted(metrics.approx_roc_auc(scores_df).collect())
    assert approx == [
        pytest.approx(tuple(row), abs=0.002) for row in sorted(exact_df.collect())
    ]


def test_approx_roc_auc_is_within_tolerance_on_sample_data(spark, sample_folder):
    exact = sorted(scores.roc_auc(spark, sample_folder).collect())
    approx = sorted(scores.approx_roc_auc(spark, sample_folder).collect())
    assert approx == [pytest.approx(tuple(row), abs=0.002) for row in exact]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((0, 0, 8732, 18713), (0.681836, 0, 0, 0)),
        ((7102, 7847, 1630, 10866), (0.654691, 0.475082, 0.813330, 0.599806)),
        ((6605, 8226, 2127, 10487), (0.622773, 0.445351, 0.756413, 0.560625)),
        ((0, 0, 0, 0), (0, 0, 0, 0)),
    ],
)
def test_binary_metrics_from_confusion_matrix_counts(counts, expected):
    row = metrics.with_binary_metrics(
        make_df("tp long, fp long, fn long, tn long", [counts])
    ).first()
    assert row[4:] == pytest.approx(expected, abs=5e-7)


def test_threshold_sweep_uses_inclusive_lower_bounds():
    at_threshold = [("m", 1, pct / 100) for pct in range(0, 101, 5)]
    below_threshold = [
        ("m", 0, float(np.nextafter(pct / 100, 0))) for pct in range(5, 101, 5)
    ]
    sweep_df = metrics.threshold_sweep(
        make_df(SCORES_SCHEMA, at_threshold + below_threshold)
    )
    expected = [(pct, 21 - pct // 5, 20 - pct // 5) for pct in range(0, 101, 5)]
    assert_same_rows(sweep_df.select("threshold_pct", "tp", "fp"), expected)


def test_boundary_probability_is_positive_in_serving_but_not_evaluation(spark):
    boundary = lit(0.5)
    predictions_df = spark.range(1).select(
        metrics.serving_prediction(boundary), metrics.evaluation_prediction(boundary)
    )
    assert tuple(predictions_df.first()) == (1, 0)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_approx_country_counts_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = (
        features.occurrence_rollup(spark, folder)
        .toPandas()
        .set_index(SPECIES_KEY)
        .sort_index()
    )
    approx = (
        features.approx_country_counts(spark, folder)
        .toPandas()
        .set_index(SPECIES_KEY)
        .sort_index()
    )
    shared_columns = ["gbif_occurrence_count", "gbif_geo_spread"]
    assert approx[shared_columns].equals(exact[shared_columns])
    abs_error = (approx.approx_country_count - exact.gbif_country_count).abs()
    assert (abs_error <= 0.05 * exact.gbif_country_count).all()
