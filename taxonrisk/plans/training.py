"""Compare classifiers on a shared train/test split and retrain the random forest for serving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from taxonrisk.domain import LABEL_COLUMN, get_row_id_columns
from taxonrisk.models.classifiers import (
    FOREST_MODEL_NAME,
    LOGISTIC_MODEL_NAME,
    ThreatModel,
    Trainer,
)
from taxonrisk.models.evaluation import holdout_metrics, majority_baseline, predict
from taxonrisk.models.inputs import ALL_INPUTS, model_input
from taxonrisk.operators import metrics
from taxonrisk.operators.sampling import Split, stratified_split
from taxonrisk.operators.schema import select_columns, stack
from taxonrisk.plans.feature_export import load_features
from taxonrisk.runtime import materialize, run_concurrently, create_small_df
from taxonrisk.sources.tables import write_csv, write_table

MODEL_RESULTS_TABLE = "model_results"

# Probability differences above this tolerance mean the save/load round trip changed the model.
_RELOAD_TOLERANCE = 1e-12


def split_model_input(features: DataFrame) -> Split:
    """Build the model input from a materialized feature table and split it into train and test."""
    return stratified_split(model_input(features))


def create_trainer(split: Split) -> Trainer:
    """Create a trainer that uses only the training set of ``split``."""
    return Trainer(split.train, split.sizes.train)


def _write_forest_reports(counts: DataFrame, output_folder: str) -> None:
    write_table(
        metrics.classification_report(counts), output_folder, "classification_report"
    )
    write_table(metrics.confusion_matrix(counts), output_folder, "confusion_matrix")


def evaluate_forest(features: DataFrame, output_folder: str) -> DataFrame:
    """Fit the random forest, then write and return its predictions for all rows.

    Also writes the classification report and confusion matrix for the test set.
    """
    split = split_model_input(features)
    forest = create_trainer(split).forest()
    predictions = write_table(
        predict(forest, split.rows), output_folder, "forest_predictions"
    )
    test_predictions = predictions.filter(col("split") == "test").withColumn(
        "model", lit(FOREST_MODEL_NAME)
    )
    _write_forest_reports(metrics.count_outcomes(test_predictions), output_folder)
    return predictions


def forest_holdout_report(features: DataFrame) -> DataFrame:
    """Fit the random forest on the training set and report per-class errors on the test set."""
    split = split_model_input(features)
    test_predictions = create_trainer(split).forest().score(split.test)
    return metrics.holdout_report(metrics.count_outcomes(test_predictions, by=()))


def compare_models(features: DataFrame, output_folder: str) -> DataFrame:
    """Evaluate the majority baseline, logistic regression and random forest on the same split.

    Writes the comparison table, a CSV of its five metrics, and the forest's classification report
    and confusion matrix. ``features`` is scanned several times, so it should be materialized.
    """
    spark = features.sparkSession
    split = split_model_input(features)
    trainer = create_trainer(split)
    models = run_concurrently(
        spark,
        {LOGISTIC_MODEL_NAME: trainer.logistic, FOREST_MODEL_NAME: trainer.forest},
    )
    results = stack(
        [majority_baseline(spark, split.sizes), holdout_metrics(models, split.test)]
    )
    comparison = results.select(
        "model",
        lit(split.sizes.n_train).cast("long").alias("n_train"),
        lit(split.sizes.n_test).cast("long").alias("n_test"),
        lit(split.sizes.test[1]).cast("long").alias("n_test_threatened"),
        *metrics.OUTCOME_COLUMNS,
        *metrics.METRICS,
    )
    written = write_table(comparison.repartition(1), output_folder, "model_comparison")
    write_csv(
        written.select("model", *metrics.METRICS), output_folder, MODEL_RESULTS_TABLE
    )
    _write_forest_reports(
        written.filter(col("model") == FOREST_MODEL_NAME), output_folder
    )
    return written


def publish_forest(split: Split, model_folder: str) -> ThreatModel:
    """Fit the random forest on the training set and save it to ``model_folder`` for serving."""
    forest = create_trainer(split).forest()
    forest.save(model_folder)
    return forest


def train_serving_model(
    spark: SparkSession,
    feature_table: str,
    model_folder: str,
    inputs: Sequence[str] = ALL_INPUTS,
) -> DataFrame:
    """Retrain, save and reload the serving model, and return its metadata as a single row.

    The table at ``feature_table`` must contain the label column and all ``inputs``.
    """
    features = load_features(spark, feature_table)
    split = split_model_input(
        select_columns(features, [*get_row_id_columns(features), *inputs, LABEL_COLUMN])
    )
    fitted = publish_forest(split, model_folder)
    loaded = ThreatModel.load(model_folder)

    abs_diff = F.abs(col("probability") - col("fitted_probability"))
    scores = materialize(
        loaded.score(fitted.score(split.rows, "fitted_probability")).select(
            "split",
            LABEL_COLUMN,
            "probability",
            (abs_diff > _RELOAD_TOLERANCE).alias("differs"),
        )
    )
    test_metrics = metrics.evaluate(
        scores.filter(col("split") == "test"), ["split"]
    ).first()
    trees = loaded.classifier.trees
    metadata = {
        "model string": FOREST_MODEL_NAME,
        "n_train long": split.sizes.n_train,
        "n_train_threatened long": split.sizes.train[1],
        "n_inputs int": len(loaded.encoder.inputs),
        "n_trees int": len(trees),
        "deepest_tree int": max(tree.depth for tree in trees),
        "n_reload_differences long": scores.filter("differs").count(),
        "test_roc_auc double": test_metrics.roc_auc,
    }
    return create_small_df(spark, [tuple(metadata.values())], ", ".join(metadata))
