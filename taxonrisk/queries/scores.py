"""Evaluation of the external models whose predictions are logged in ``score_log``."""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.operators import metrics
from taxonrisk.queries.features import labelled
from taxonrisk.sources.tables import read_table


def _read_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.labelled_scores(read_table(spark, folder, "score_log"))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, plus precision, recall and F1 for the threatened class."""
    return metrics.with_binary_metrics(
        metrics.count_outcomes(_read_labelled_scores(spark, folder))
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    metrics_df = metrics.evaluate(_read_labelled_scores(spark, folder))
    return metrics_df.select("model", "n_positive", "n_negative", "roc_auc")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002 in a single pass."""
    return metrics.approx_roc_auc(_read_labelled_scores(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(
        metrics.count_outcomes(_read_labelled_scores(spark, folder))
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix, normalised by true label."""
    return metrics.confusion_matrix(
        metrics.count_outcomes(_read_labelled_scores(spark, folder))
    )


def unpivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the metrics to one row per model and metric, for side-by-side charts."""
    return metrics.unpivot_metrics(
        metrics.evaluate(_read_labelled_scores(spark, folder))
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall trade-off across decision thresholds."""
    return metrics.threshold_sweep(_read_labelled_scores(spark, folder))


def metrics_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model per taxonomic class to show where recall or ranking quality is low."""
    return metrics.metrics_by_class(
        _read_labelled_scores(spark, folder), labelled(spark, folder, "class")
    )
