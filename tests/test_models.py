"""Tests for encoders and classifiers: NumPy parity, holdout performance and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from taxonrisk.domain import InputError
from taxonrisk.models import classifiers, encoding, evaluation
from taxonrisk.models.classifiers import (
    ARTIFACT_NAME,
    ThreatModel,
    Trainer,
    balanced_weights,
)
from taxonrisk.models.inputs import ALL_INPUTS, RANGE_INPUTS, TAXON_INPUTS, model_input
from taxonrisk.plans import training
from taxonrisk.plans.reassessment import reassessment_candidates
from taxonrisk.queries import learning
from taxonrisk.sources.tables import csv_path, read_csv, read_table
from tests.support import assert_same_rows, make_df, pairwise_auc

NUMERIC_INPUTS = list(ALL_INPUTS[len(TAXON_INPUTS) :])
MINIMAL_SCHEMA = (
    "row_id long, class_final string, order_final string, family_final string, x double"
)


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def features(spark, sample_folder):
    return learning.materialize_modelling_features(spark, sample_folder)


@pytest.fixture(scope="module")
def inputs(features) -> pd.DataFrame:
    return to_pandas_by_row_id(model_input(features))


def build_design_matrix(inputs: pd.DataFrame, train_mask: pd.Series) -> pd.DataFrame:
    """Build the design matrix, fitted on the training rows, with (feature, taxon) column labels."""
    train = inputs[train_mask]
    one_hot = {
        (c, v): inputs[c] == v for c in TAXON_INPUTS for v in sorted(set(train[c]))
    }
    scaled = {
        (c, ""): (inputs[c] - train[c].mean()) / train[c].std(ddof=0)
        for c in NUMERIC_INPUTS
    }
    return pd.DataFrame(one_hot | scaled).astype(float)


class LogisticObjective:
    """Class-balanced log loss plus half the squared L2 norm, excluding the intercept (beta[0])."""

    def __init__(self, matrix: pd.DataFrame, labels: pd.Series):
        self.x = np.column_stack([np.ones(len(matrix)), matrix])
        self.y = labels.to_numpy()
        self.weights = len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalty = np.r_[0, np.ones(matrix.shape[1])]

    def value(self, beta: np.ndarray) -> float:
        losses = np.logaddexp(0, self.x @ beta * (1 - 2 * self.y))
        return self.weights @ losses + self.penalty @ beta**2 / 2

    def minimiser(self) -> np.ndarray:
        beta = np.zeros(self.x.shape[1])
        for _ in range(10):
            p = 1 / (1 + np.exp(-self.x @ beta))
            gradient = self.x.T @ (self.weights * (p - self.y)) + self.penalty * beta
            hessian = (self.x.T * self.weights * p * (1 - p)) @ self.x + np.diag(
                self.penalty
            )
            beta -= np.linalg.solve(hessian, gradient)
        return beta


def test_encoder_handles_unseen_empty_constant_and_infinite_inputs():
    train_df = make_df(
        f"{MINIMAL_SCHEMA}, y double",
        [(1, "", "o", "f", 1.0, 0.1), (2, "b", "o", "f", 3.0, 0.1)],
    )
    encoder = encoding.Encoder.fit(train_df, ["x", "y"])
    unseen_df = make_df(
        f"{MINIMAL_SCHEMA}, y double", [(3, "new", "o", "o", float("inf"), 2.1)]
    )
    vectors_df = encoder.transform(train_df.union(unseen_df)).select(
        "row_id", vector_to_array("features")
    )
    assert dict(vectors_df.collect()) == {
        1: [1, 0, 1, 1, -1, 0],
        2: [0, 1, 1, 1, 1, 0],
        3: [0, 0, 1, 0, 1, 2],
    }


def test_taxon_encoder_rejects_oversized_vocabulary():
    df = make_df(MINIMAL_SCHEMA, [(i, "c", "o", str(i), 0.0) for i in range(20)])
    assert encoding.TaxonEncoder.fit(df, max_taxa=22).width == 22
    with pytest.raises(InputError, match="22 taxa"):
        encoding.TaxonEncoder.fit(df, max_taxa=21)


def test_balanced_weights():
    assert balanced_weights({0: 3, 1: 1}) == {0: 2 / 3, 1: 2}
    assert balanced_weights({0: 0, 1: 5}) == {1: 1}


def test_model_input_omits_missing_occurrence_features(features):
    no_gbif_df = features.drop(*[name for name in features.columns if "gbif" in name])
    assert model_input(no_gbif_df).columns == [
        "row_id",
        *TAXON_INPUTS,
        *RANGE_INPUTS,
        "threatened",
    ]


def test_design_matrix_is_fitted_on_training_rows_only(spark, sample_folder, inputs):
    actual = to_pandas_by_row_id(learning.design_matrix(spark, sample_folder))
    expected = build_design_matrix(inputs, actual.split == "train").to_numpy()
    assert set(actual.width) == {expected.shape[1]}
    np.testing.assert_allclose(np.stack(actual.scaled), expected[:, -10:], atol=1e-9)
    one_hot_indices = [np.flatnonzero(row).tolist() for row in expected[:, :-10]]
    assert list(map(list, actual.hot_positions)) == one_hot_indices
    assert min(map(len, one_hot_indices)) < 3


def test_logistic_probabilities_match_numpy_reference(spark, sample_folder, inputs):
    actual = to_pandas_by_row_id(learning.logistic_regression(spark, sample_folder))
    train_mask = actual.split == "train"
    matrix = build_design_matrix(inputs, train_mask)
    beta = LogisticObjective(
        matrix[train_mask], inputs.threatened[train_mask]
    ).minimiser()
    expected = 1 / (1 + np.exp(-beta[0] - matrix @ beta[1:]))
    assert (actual.probability - expected).abs().mean() < 0.002
    assert actual.predicted.tolist() == (actual.probability > 0.5).tolist()


def test_logistic_coefficients_minimise_objective(spark, sample_folder, inputs):
    terms = learning.logistic_coefficients(spark, sample_folder).toPandas()
    matrix = build_design_matrix(inputs, inputs.threatened >= 0)
    assert len(terms) == matrix.shape[1] + 1
    terms = terms.set_index(["feature", "taxon"]).loc[
        [("intercept", ""), *matrix.columns]
    ]
    objective = LogisticObjective(matrix, inputs.threatened)
    min_loss = objective.value(objective.minimiser())
    assert objective.value(terms.coefficient.to_numpy()) == pytest.approx(
        min_loss, rel=1e-4
    )
    assert terms.n_rows.tolist() == [
        len(inputs),
        *matrix.sum()[:-10],
        *[len(inputs)] * 10,
    ]


def test_forest_holdout_performance_and_reports(spark, features, tmp_path):
    predictions = training.evaluate_forest(features, str(tmp_path)).toPandas()
    test = predictions[predictions.split == "test"]
    recall = test.predicted[test.threatened == 1].mean()
    assert len(predictions) == features.count()
    assert (
        pairwise_auc(list(zip(test.threatened, test.probability))) > 0.72
        and recall > 0.55
    )
    report_df = read_table(spark, str(tmp_path), "classification_report")
    assert report_df.where("line = 'Threatened'").first().recall == pytest.approx(
        recall
    )
    confusion_df = read_table(spark, str(tmp_path), "confusion_matrix")
    assert confusion_df.where(
        "actual = 1 AND predicted = 1"
    ).first().share == pytest.approx(recall)

    holdout_report = (
        training.forest_holdout_report(features).toPandas().set_index("line")
    )
    for label, label_name in enumerate(["Not Threatened", "Threatened"]):
        counts = np.bincount(test.predicted[test.threatened == label]).tolist()
        assert (
            holdout_report.loc[label_name, ["n_predicted_0", "n_predicted_1"]].tolist()
            == counts
        )
        n_predicted = (test.predicted == label).sum()
        assert holdout_report.precision[label_name] == pytest.approx(
            counts[label] / n_predicted
        )
    assert holdout_report.recall["macro avg"] > 0.62


def test_forest_splits_on_rare_taxa_in_large_dataset(spark):
    df = spark.range(1_000_000).selectExpr(
        "id AS row_id",
        "'c' AS class_final",
        "'o' AS order_final",
        "IF(id < 160, 'rare ' || id % 16, 'usual ' || id % 20) AS family_final",
        "0D AS x",
        "int(id < 160) AS threatened",
    )
    model = Trainer(df, {0: 999_840, 1: 160}, ["x"]).forest(trees=12)
    importances = model.classifier.featureImportances.toArray()[2:]
    used_families = [
        name
        for name, w in zip(model.encoder.taxa.vocabulary["family_final"], importances)
        if w
    ]
    assert sum(name.startswith("rare") for name in used_families) == 16


@pytest.mark.parametrize("n_rows", [400_000, 4_000_000, 24_000_000])
@pytest.mark.parametrize("width", [20, 1_500, 50_000])
def test_forest_partition_count_bounds_memory_per_task(n_rows, width):
    assert (
        n_rows
        / classifiers.forest_partition_count(n_rows, width, 100)
        * 4
        * (width + 100)
        < 300e6
    )


def test_wide_rows_increase_map_tasks_but_not_reduce_tasks(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "_FOREST_BYTES_PER_TASK", 100_000, raising=False)
    sc = spark.sparkContext
    n_rows = 100 * (sc.defaultParallelism + 20)
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "'c' AS class_final",
        "'o' AS order_final",
        "'f' || id % 245 AS family_final",
        "double(id % 2) AS x",
        "int(id % 2) AS threatened",
    )
    trainer = Trainer(df, {0: n_rows // 2, 1: n_rows // 2}, ["x"])
    sc.setLocalProperty("spark.jobGroup.id", "wide forest")
    try:
        trainer.forest(trees=2, max_depth=2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup("wide forest")))
    job_stages = [
        [tracker.getStageInfo(i) for i in sorted(job.stageIds)] for job in jobs
    ]
    *_, map_stage, reduce_stage = [
        s for s in job_stages if s[-1].name.startswith("collectAsMap")
    ][-1]
    assert (map_stage.numTasks, reduce_stage.numTasks) == (
        n_rows // 100,
        sc.defaultParallelism,
    )
    assert not sc.getConf().contains("spark.default.parallelism")


def test_reassessment_out_of_fold_scores_match_numpy_reference(
    spark, sample_folder, inputs
):
    actual = to_pandas_by_row_id(learning.reassessment_candidates(spark, sample_folder))
    assert actual.groupby("scientific_name_clean").fold.nunique().max() == 1
    assert actual.fold[actual.scientific_name_clean.isna()].nunique() > 1
    assert pairwise_auc(list(zip(actual.threatened, actual.probability))) > 0.77
    train_mask = actual.fold != 3
    matrix = build_design_matrix(inputs, train_mask)
    beta = LogisticObjective(
        matrix[train_mask], inputs.threatened[train_mask]
    ).minimiser()
    expected = 1 / (1 + np.exp(-beta[0] - matrix[~train_mask].to_numpy() @ beta[1:]))
    assert np.abs(actual.probability[~train_mask] - expected).mean() < 0.005
    candidates = actual.query("threatened == 0 and probability >= 0.5")
    ranks = candidates.sort_values("probability", ascending=False, kind="stable")[
        "rank"
    ]
    assert ranks.tolist() == list(range(1, actual.candidate.sum() + 1))
    assert actual["rank"].count() == len(candidates)


def test_model_comparison(spark, sample_folder, features, tmp_path):
    comparison_df = training.compare_models(features, str(tmp_path))
    metrics_by_model = {row.model: row for row in comparison_df.collect()}
    for row in metrics_by_model.values():
        assert (row.tp + row.fn, row.fp + row.tn + row.tp + row.fn) == (
            row[3],
            row.n_test,
        )
    for model, min_auc in (("Logistic Regression", 0.76), ("Random Forest", 0.72)):
        assert (
            metrics_by_model[model].roc_auc > min_auc
            and metrics_by_model[model].recall > 0.55
        )
    baseline = learning.majority_baseline(spark, sample_folder).first()
    assert metrics_by_model["Majority Baseline"][4:] == baseline[2:]
    published_df = read_csv(
        spark, csv_path(str(tmp_path), training.MODEL_RESULTS_TABLE)
    )
    assert published_df.columns == [
        "model",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    ]
    assert published_df.count() == 3


def test_occurrence_feature_gain(spark, sample_folder):
    full, reduced = sorted(
        learning.occurrence_feature_gain(spark, sample_folder).collect()
    )
    assert (full.feature_set, full.n_inputs, reduced.n_inputs) == (
        "with_occurrences",
        13,
        10,
    )
    assert (full.auc_gain, reduced.auc_gain) == (full.roc_auc - reduced.roc_auc, 0)
    assert min(full.roc_auc, reduced.roc_auc) > 0.75


def test_feature_importance_ranks_informative_feature_first(spark):
    rng = np.random.default_rng(5)
    rows = [
        (i, "c", f"o{i % 4}", f"f{i % 3}", rng.random(), int(i % 4 == 0))
        for i in range(400)
    ]
    trainer = Trainer(
        make_df(f"{MINIMAL_SCHEMA}, threatened int", rows), {0: 300, 1: 100}, ["x"]
    )
    ranking = evaluation.feature_importance(spark, trainer.forest(trees=20)).collect()
    assert ranking[0][:3] == (1, "order_final", 4) and ranking[0].importance > 0.8
    assert sum(row.importance for row in ranking) == pytest.approx(1)


@pytest.mark.parametrize("label", [0, 1])
def test_training_on_single_label_predicts_that_label(label):
    df = make_df(
        f"{MINIMAL_SCHEMA}, threatened int",
        [(i, "c", "o", "f", i / 2, label) for i in range(9)],
    )
    trainer = Trainer(df, {label: 9}, ["x"])
    for model in (trainer.logistic(), trainer.forest(trees=3)):
        assert {row.probability for row in model.score(df).collect()} == {label}


def test_forest_is_independent_of_row_order(spark, awkward_folder):
    features = learning.materialize_modelling_features(spark, awkward_folder)
    scored_dfs = [
        training.create_trainer(training.split_model_input(df))
        .forest(trees=10)
        .score(features)
        for df in (features, features.repartition(5))
    ]
    assert_same_rows(*scored_dfs)


def test_serving_model_save_load_round_trip(spark, features, tmp_path):
    features_path = str(tmp_path / "features")
    model_dir = str(tmp_path / "model")
    features.write.parquet(features_path)
    report = training.train_serving_model(spark, features_path, model_dir).first()
    assert (report.n_inputs, report.n_trees, report.n_reload_differences) == (
        13,
        100,
        0,
    )
    assert report.deepest_tree <= 10 and report.test_roc_auc > 0.72
    assert ThreatModel.load(model_dir).encoder.inputs == ALL_INPUTS
    predictions_df = PipelineModel.load(f"{model_dir}/{ARTIFACT_NAME}").transform(
        model_input(features)
    )
    assert predictions_df.where("prediction = 1").count() > 0


def test_training_rejects_missing_columns_and_empty_input(spark, features, tmp_path):
    features.drop("log_gbif_geo_spread").write.parquet(str(tmp_path / "features"))
    with pytest.raises(InputError, match="log_gbif_geo_spread"):
        training.train_serving_model(
            spark, str(tmp_path / "features"), str(tmp_path / "model")
        )
    with pytest.raises(InputError, match="no species to train on"):
        training.compare_models(features.limit(0), str(tmp_path))


@pytest.mark.parametrize(
    ("n_rows", "label", "expected"), [(1, 0, 0.5), (30, 0, 0.0), (30, 1, 1.0)]
)
def test_reassessment_handles_single_label_input(spark, n_rows, label, expected):
    exprs = [
        "string(id) AS scientific_name",
        "'LC' AS category_final",
        f"{label} AS threatened",
    ]
    actual_df = reassessment_candidates(
        spark.range(n_rows).selectExpr("id AS row_id", *exprs)
    )
    assert [row.probability for row in actual_df.collect()] == [expected] * n_rows
