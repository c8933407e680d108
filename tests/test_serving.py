"""Test the scoring queries against a random forest trained, saved and applied by the tests."""

import numpy as np
import pandas as pd
import pytest

from taxonrisk.models.classifiers import ARTIFACT_NAME, ThreatModel
from taxonrisk.models.explanation import ForestExplainer
from taxonrisk.models.inputs import (
    ALL_INPUTS,
    RANGE_INPUTS,
    SIGHTING_INPUTS,
    TAXON_INPUTS,
)
from taxonrisk.queries import features, learning, searches_sql
from taxonrisk.sources.tables import read_table
from tests.support import assert_same_rows, make_df, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def scored(spark, sample_folder, model_folder) -> pd.DataFrame:
    features_df = features.feature_table(spark, sample_folder)
    return (
        ThreatModel.load(model_folder)
        .serve(features_df)
        .toPandas()
        .set_index("row_id", drop=False)
    )


def test_score_species(spark, sample_folder, scored):
    actual = learning.score_species(spark, sample_folder)
    assert_same_rows(actual, scored[actual.columns].itertuples(index=False))
    assert pairwise_auc(list(zip(scored.threatened, scored.probability))) > 0.75
    assert scored.predicted.tolist() == (scored.probability >= 0.5).tolist()
    assert scored.groupby(list(ALL_INPUTS)).probability.nunique().max() == 1


def test_scoring_preserves_extra_columns_with_any_name(model_folder):
    schema = "features string, prediction string, `ref.no` int, probability string"
    scored = ThreatModel.load(model_folder).score(
        make_df(schema, [("spots", "none", 7, "stale")])
    )
    assert scored.first()[:3] == ("spots", "none", 7)
    assert 0 <= scored.first().probability <= 1


def test_prediction_agreement(spark, sample_folder, scored):
    is_correct = scored.predicted == scored.threatened
    by_category = is_correct.groupby([scored.category_final, scored.threatened])
    expected = by_category.agg(
        ["size", "sum", lambda group: (~group).sum(), "mean"]
    ).reset_index()
    actual = learning.prediction_agreement(spark, sample_folder)
    assert_same_rows(actual, expected.itertuples(index=False))


def test_species_risk_lookup(spark, sample_folder, scored):
    selections_sql = f"""
        SELECT request_id, min(row_id) AS row_id
        FROM ({searches_sql.SEARCH_FIRST_MATCHES}) JOIN search_requests USING (request_id)
        WHERE chosen_label = display_name GROUP BY request_id
    """
    predictions = scored.drop(columns="row_id").assign(
        agrees=scored.predicted == scored.threatened
    )
    expected = (
        run_sql(selections_sql, sample_folder)
        .to_pandas()
        .join(predictions, on="row_id")
    )
    actual = learning.species_risk_lookup(spark, sample_folder)
    assert len(expected) > 50
    assert_same_rows(actual, expected[actual.columns].itertuples(index=False))


def test_scenarios_with_small_ranges_have_higher_risk(spark, sample_folder):
    actual = learning.score_scenarios(spark, sample_folder).toPandas()
    assert len(actual) == read_table(spark, sample_folder, "scenarios").count()
    log_area = actual.log_range_area
    assert (
        actual.probability[log_area < 1].mean()
        > actual.probability[log_area > 5].mean()
    )


def test_range_size_response(spark, sample_folder, model_folder):
    actual = (
        learning.range_size_response(spark, sample_folder)
        .orderBy("log_range_area")
        .collect()
    )
    without_area_df = features.feature_table(spark, sample_folder).drop(
        "log_range_area"
    )
    expected = ThreatModel.load(model_folder).serve(without_area_df).toPandas()
    means = (expected.probability.mean(), expected.predicted.mean())
    assert tuple(actual[0]) == pytest.approx((0, len(expected), *means))
    assert actual[0].mean_probability > actual[-1].mean_probability


def test_score_data_deficient(spark, sample_folder):
    actual = learning.score_data_deficient(spark, sample_folder).toPandas()
    backfilled = features.backfill_attributes(spark, sample_folder).toPandas()
    assert sorted(actual.row_id) == sorted(
        backfilled.row_id[backfilled.disposition == "data_deficient"]
    )
    log_area = actual.log_range_area
    assert (
        actual.probability[log_area < 1].mean()
        > actual.probability[log_area > 3].mean()
    )
    assert actual.class_final.notna().all() and actual.probability.between(0, 1).all()


def test_forest_feature_importance(spark, sample_folder):
    ranking = learning.forest_feature_importance(spark, sample_folder).toPandas()
    assert sorted(ranking.feature) == sorted(ALL_INPUTS)
    assert ranking.sort_values("rank").importance.is_monotonic_decreasing


def test_feature_contributions_match_manual_tree_traversal(
    spark, awkward_folder, model_folder
):
    explainer = ForestExplainer(spark, model_folder)
    features_df = (
        features.feature_table(spark, awkward_folder).orderBy("row_id").limit(150)
    )
    features_df = spark.createDataFrame(
        features_df.select("row_id", *ALL_INPUTS).toArrow()
    )
    node_rows = spark.read.parquet(
        f"{model_folder}/{ARTIFACT_NAME}/stages/*Forest*/data"
    ).collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    terms = explainer.model.encoder.terms

    def get_probability(node) -> float:
        return node.impurityStats[1] / sum(node.impurityStats)

    def traverse_forest(vector: np.ndarray) -> list[float]:
        totals = dict.fromkeys(["probability", "baseline", *ALL_INPUTS], 0.0)
        for tree_id in range(100):
            node = nodes[tree_id, 0]
            totals["baseline"] += get_probability(node) / 100
            while node.leftChild >= 0:
                index, split_values, n_categories = node.split
                goes_left = (
                    vector[index] in split_values
                    if n_categories > 0
                    else vector[index] <= split_values[0]
                )
                child = nodes[tree_id, node.leftChild if goes_left else node.rightChild]
                totals[terms[index][0]] += (
                    get_probability(child) - get_probability(node)
                ) / 100
                node = child
            totals["probability"] += get_probability(node) / 100
        return list(totals.values())

    vectors = (
        explainer.model.classify(features_df).select("row.row_id", "features").collect()
    )
    expected = [
        (row_id, *traverse_forest(vector.toArray())) for row_id, vector in vectors
    ]
    assert_same_rows(explainer.explain(features_df).drop(*ALL_INPUTS), expected)
    assert explainer.explain(features_df.limit(0)).isEmpty()


def test_risk_score_explanation(spark, sample_folder, scored):
    actual = (
        learning.risk_score_explanation(spark, sample_folder)
        .toPandas()
        .set_index("row_id")
    )
    assert sorted(actual.index) == sorted(scored.index)
    assert (actual.probability - scored.probability).abs().max() < 1e-9
    total = actual.baseline + actual.filter(like="effect_").sum(axis=1)
    assert (total - actual.probability).abs().max() < 1e-12
    effect = actual.effect_log_range_area
    log_area = scored.log_range_area
    assert (
        effect[log_area.between(0, 1, "neither")].mean()
        > 0
        > effect[log_area > 3].mean()
    )
