"""Evaluate fitted models on held-out data and report their coefficients and feature importances."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from taxonrisk.domain import LABEL_COLUMN
from taxonrisk.models.classifiers import ThreatModel, Trainer
from taxonrisk.models.inputs import RANGE_INPUTS, SIGHTING_INPUTS, TAXON_INPUTS
from taxonrisk.operators.metrics import (
    evaluate,
    evaluation_prediction,
    with_binary_metrics,
)
from taxonrisk.operators.sampling import Split, SplitSizes
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import materialize, run_concurrently, create_small_df

BASELINE_MODEL_NAME = "Majority Baseline"


def majority_baseline(spark: SparkSession, sizes: SplitSizes) -> DataFrame:
    """Return test confusion counts and metrics for the majority training label (0 on a tie)."""
    majority_label = int(sizes.train[1] > sizes.train[0])
    predicted_positives = [majority_label * sizes.test[label] for label in (1, 0)]
    predicted_negatives = [(1 - majority_label) * sizes.test[label] for label in (1, 0)]
    confusion_df = create_small_df(
        spark,
        [
            (
                BASELINE_MODEL_NAME,
                majority_label,
                *predicted_positives,
                *predicted_negatives,
            )
        ],
        "model string, predicted int, tp long, fp long, fn long, tn long",
    )
    return with_binary_metrics(confusion_df).withColumn(
        "roc_auc", lit(None).cast("double")
    )


def predict(model: ThreatModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` and the ``predicted`` label used for evaluation, and drop the inputs."""
    scored_df = model.score(df).drop(*model.encoder.inputs)
    return scored_df.withColumn("predicted", evaluation_prediction(col("probability")))


def holdout_metrics(models: Mapping[str, ThreatModel], test_df: DataFrame) -> DataFrame:
    """Return confusion counts and all metrics for each named ``model`` on the same test set."""
    scores = [
        model.score(test_df).select(
            lit(name).alias("model"), LABEL_COLUMN, "probability"
        )
        for name, model in models.items()
    ]
    return evaluate(materialize(stack(scores)))


def occurrence_feature_gain(split: Split) -> DataFrame:
    """Compare ROC AUC and recall of logistic models fitted with and without the sighting inputs."""

    def fit(numeric_cols: Sequence[str]) -> ThreatModel:
        return Trainer(split.train, split.sizes.train, numeric_cols).logistic()

    full = "with_occurrences"
    reduced = "without_occurrences"
    models = run_concurrently(
        split.rows.sparkSession,
        {
            full: lambda: fit(RANGE_INPUTS + SIGHTING_INPUTS),
            reduced: lambda: fit(RANGE_INPUTS),
        },
    )
    is_full = col("model") == full
    n_inputs = {name: len(model.encoder.inputs) for name, model in models.items()}
    metrics_df = materialize(holdout_metrics(models, split.test))
    return metrics_df.select(
        col("model").alias("feature_set"),
        when(is_full, n_inputs[full]).otherwise(n_inputs[reduced]).alias("n_inputs"),
        lit(split.sizes.n_train).cast("long").alias("n_train"),
        lit(split.sizes.n_test).cast("long").alias("n_test"),
        "roc_auc",
        "recall",
        (col("roc_auc") - lit(metrics_df.filter(~is_full).first().roc_auc)).alias(
            "auc_gain"
        ),
    )


def logistic_coefficients(model: ThreatModel, df: DataFrame) -> DataFrame:
    """Return the intercept and each term's coefficient, with its support (row count) in ``df``."""
    classifier = model.classifier
    spark = df.sparkSession
    rows = [("intercept", "", classifier.intercept)]
    rows += [
        (*term, c)
        for term, c in zip(model.encoder.terms, classifier.coefficients.toArray())
    ]
    coefficients = create_small_df(
        spark, rows, "feature string, taxon string, coefficient double"
    )
    dense_features = ["intercept", *model.encoder.numeric_inputs]
    support = (
        df.select(*TAXON_INPUTS, *[lit("").alias(name) for name in dense_features])
        .unpivot([], None, "feature", "taxon")
        .groupBy("feature", "taxon")
        .agg(count("*").alias("n_rows"))
    )
    return support.join(coefficients, ["feature", "taxon"])


def feature_importance(spark: SparkSession, model: ThreatModel) -> DataFrame:
    """Rank a random forest's inputs by their share of the total impurity decrease.

    The ``n_terms`` one-hot features of each taxonomy input are aggregated. Importances sum to 1.
    """
    importances = {name: [] for name in model.encoder.inputs}
    for (name, _), importance in zip(
        model.encoder.terms, model.classifier.featureImportances.toArray()
    ):
        importances[name].append(importance)
    ranked_inputs = sorted(importances, key=lambda name: -sum(importances[name]))
    rows = [
        (rank, n, len(importances[n]), sum(importances[n]))
        for rank, n in enumerate(ranked_inputs, 1)
    ]
    return create_small_df(
        spark, rows, "rank int, feature string, n_terms int, importance double"
    )
