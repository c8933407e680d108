"""Classification metrics for multiple models at once.

The input is a table of *scores*: a 0/1 ``threatened`` label and a ``probability`` per row, grouped
by the columns in ``by``. Threatened is the positive class, and a ratio with a zero denominator
is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from taxonrisk.domain import SPECIES_KEY, LABEL_COLUMN, get_row_id_columns
from taxonrisk.functions.categories import is_modelled, fill_unknown_taxon, threat_label
from taxonrisk.functions.numeric import divide_or_zero
from taxonrisk.functions.text import name_key
from taxonrisk.operators.joins import find_salt, lookup_join
from taxonrisk.operators.ordering import SLICE_COL, Slicer, fit_slicer
from taxonrisk.operators.overview import counts_by_category, explode_category_counts

MODEL_GROUP_KEYS = ("model",)
OUTCOME_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def evaluation_prediction(probability: Column) -> Column:
    """Return the predicted label for evaluation, where exactly 0.5 is not threatened."""
    return (probability > 0.5).cast("int")


def serving_prediction(probability: Column) -> Column:
    """Return the predicted label for serving, where exactly 0.5 is conservatively threatened."""
    return (probability >= 0.5).cast("int")


def labelled_scores(score_log: DataFrame) -> DataFrame:
    """Keep and label the logged scores with a probability in [0, 1] and a modelled category."""
    category = col("recorded_category")
    valid_scores = score_log.filter(
        col("probability").between(0, 1) & is_modelled(category)
    )
    return valid_scores.withColumn(LABEL_COLUMN, threat_label(category))


def _outcome_count_aggs(
    flagged: Column, positive: Column, negative: Column
) -> list[Column]:
    cells = [
        (flagged, positive),
        (flagged, negative),
        (~flagged, positive),
        (~flagged, negative),
    ]
    return [
        coalesce(F.sum(when(condition, count)), lit(0)).alias(name)
        for name, (condition, count) in zip(OUTCOME_COLUMNS, cells)
    ]


def _label_count_aggs() -> list[Column]:
    return [
        F.sum(LABEL_COLUMN).alias("n_positive"),
        F.sum(1 - col(LABEL_COLUMN)).alias("n_negative"),
    ]


def count_outcomes(
    scores: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group."""
    flagged = evaluation_prediction(col("probability")) == 1
    return scores.groupBy(*by).agg(
        *_outcome_count_aggs(flagged, col(LABEL_COLUMN), 1 - col(LABEL_COLUMN))
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, and the threatened class's precision, recall and F1, to outcome counts."""
    tp, fp, fn, tn = map(col, OUTCOME_COLUMNS)
    accuracy = divide_or_zero(tp + tn, tp + fp + fn + tn)
    return counts.withColumns({"accuracy": accuracy} | _class_metrics(tp, fp, fn))


def classification_report(
    counts: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Expand each row of counts into five: both classes, accuracy, macro and weighted averages."""
    tp, fp, fn, tn = map(col, OUTCOME_COLUMNS)
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    n_neg = tn + fp
    n_pos = tp + fn
    n = tp + fp + fn + tn
    weighted = {
        m: divide_or_zero(neg_metrics[m] * n_neg + pos_metrics[m] * n_pos, n)
        for m in neg_metrics
    }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return struct(lit(name).alias("line"), *metric_cols, support.alias("support"))

    report_rows = array(
        build_row("Not Threatened", neg_metrics, n_neg),
        build_row("Threatened", pos_metrics, n_pos),
        build_row(
            "accuracy", dict.fromkeys(neg_metrics, divide_or_zero(tp + tn, n)), n
        ),
        build_row(
            "macro avg",
            {m: (neg_metrics[m] + pos_metrics[m]) / 2 for m in neg_metrics},
            n,
        ),
        build_row("weighted avg", weighted, n),
    )
    return counts.select(*by, inline(report_rows))


def confusion_matrix(
    counts: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Expand each row of counts into four matrix cells, both raw and normalized by true label."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("n_rows"),
            divide_or_zero(col(cell), col(row[0]) + col(row[1])).alias("share"),
        )
        for actual, row in enumerate([("tn", "fp"), ("fn", "tp")])
        for predicted, cell in enumerate(row)
    ]
    return counts.select(*by, inline(array(*cells)))


def holdout_report(counts: DataFrame) -> DataFrame:
    """Build one model's :func:`classification_report` with each class's confusion matrix row."""
    report = classification_report(counts, by=OUTCOME_COLUMNS)
    is_negative = col("line") == "Not Threatened"
    is_positive = col("line") == "Threatened"
    tp, fp, fn, tn = map(col, OUTCOME_COLUMNS)
    cells = [
        when(is_negative, tn).when(is_positive, fn),
        when(is_negative, fp).when(is_positive, tp),
    ]
    shares = [
        when(isnotnull(cell), divide_or_zero(cell, col("support"))) for cell in cells
    ]
    return report.select(
        *report.drop(*OUTCOME_COLUMNS).columns,
        *(cell.alias(f"n_predicted_{label}") for label, cell in enumerate(cells)),
        *(
            share.alias(f"share_predicted_{label}")
            for label, share in enumerate(shares)
        ),
    )


def _merge_auc_partials(
    partials: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's partial AUC aggregates.

    Partials cover disjoint score ranges that increase with ``order_col``. ``wins`` counts
    concordant pairs, where a positive scores higher than a negative. Each partial adds the pairs
    between its positives and the negatives of all lower partials. Other columns are summed.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding), lit(0)).cast(
        "double"
    )
    totals = [
        F.sum(name).alias(name)
        for name in partials.columns
        if name not in (*by, order_col)
    ]
    concordant_pairs = col("wins") + col("n_positive") * negatives_below
    return partials.withColumn("wins", concordant_pairs).groupBy(*by).agg(*totals)


def _pair_count() -> Column:
    return col("n_positive").cast("double") * col("n_negative")


def evaluate(
    scores: DataFrame,
    by: Sequence[str] = MODEL_GROUP_KEYS,
    slicer: Slicer | None = None,
) -> DataFrame:
    """Compute label totals, outcome counts and all :data:`METRICS` per group, with exact ROC AUC.

    Rows are aggregated by score, then within slices of the score range, then across slices, so no
    task sorts all of a model's scores. Ties count as half, and the AUC is null unless both labels
    occur. Fitting the slices takes an extra pass over ``scores`` unless a ``slicer``, fitted on
    any table with the same scores, is provided.
    """
    slicer = slicer or fit_slicer(scores, "probability")
    flagged = evaluation_prediction(col("probability")) == 1
    score_counts = (
        scores.transform(slicer)
        .groupBy(*by, SLICE_COL, "probability")
        .agg(
            *_label_count_aggs(),
            *_outcome_count_aggs(flagged, col(LABEL_COLUMN), 1 - col(LABEL_COLUMN)),
        )
        .withColumn("wins", _pair_count() / 2)
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(score_counts, [*by, SLICE_COL], "probability"),
        by,
        SLICE_COL,
    )
    auc = try_divide("wins", _pair_count())
    return with_binary_metrics(totals).withColumn("roc_auc", auc).drop("wins")


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS, max_error: float = 0.002
) -> DataFrame:
    """Estimate each group's ROC AUC within ``max_error``, in one pass that shuffles only sketches.

    Each label's scores are summarized by evenly spaced approximate quantiles. The spacing and the
    sketch each shift that label's distribution by at most a quarter of ``max_error``, regardless
    of skew, and the AUC error is bounded by the sum of both labels' shifts.
    """
    n_quantiles = round(2 / max_error)
    midpoints_sql = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    midpoints = expr(f"array({midpoints_sql})")
    sketches = scores.groupBy(*by, LABEL_COLUMN).agg(
        F.count("*").alias("n"),
        percentile_approx("probability", midpoints, 2 * n_quantiles).alias("quantiles"),
    )
    count_if_first = when(col("index") == 0, col("n")).otherwise(0)
    score_counts = (
        sketches.select(
            *by,
            LABEL_COLUMN,
            "n",
            posexplode("quantiles").alias("index", "probability"),
        )
        .groupBy(*by, "probability")
        .agg(
            *_label_count_aggs(),
            F.sum(count_if_first * col(LABEL_COLUMN)).alias("positive_rows"),
            F.sum(count_if_first * (1 - col(LABEL_COLUMN))).alias("negative_rows"),
        )
        .withColumn("wins", _pair_count() / 2)
    )
    return _merge_auc_partials(score_counts, by, "probability").select(
        *by,
        col("positive_rows").alias("n_positive"),
        col("negative_rows").alias("n_negative"),
        try_divide("wins", _pair_count()).alias("approx_auc"),
    )


def threshold_sweep(
    scores: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS, step: int = 5
) -> DataFrame:
    """Compute outcome counts and metrics at inclusive thresholds of 0%, ``step``%, ... 100%.

    Each score is counted once, at the highest threshold it meets; only those aggregated counts are
    replicated for every threshold.
    """
    probability = col("probability")
    nearest_pct = rint(probability * 100 / step).cast("int") * step
    floor_pct = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - step
    )
    flagged = col("reached") >= col("threshold_pct")
    return (
        scores.groupBy(*by, floor_pct.alias("reached"))
        .agg(*_label_count_aggs())
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100), lit(step))))
        .groupBy(*by, "threshold_pct")
        .agg(*_outcome_count_aggs(flagged, col("n_positive"), col("n_negative")))
        .withColumns(_class_metrics(col("tp"), col("fp"), col("fn")))
    )


def unpivot_metrics(results: DataFrame) -> DataFrame:
    """Unpivot to one row per model and metric, filling a missing ROC AUC with 0."""
    return results.fillna(0.0, ["roc_auc"]).unpivot(
        "model", list(METRICS), "metric", "score"
    )


def metrics_by_class(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Compute false negatives, recall and ROC AUC per model and taxonomic class.

    Each ``score_id`` takes the class of the first feature row matching its ``scientific_name``,
    defaulting to Unknown.
    """
    first_row = F.min(struct(*get_row_id_columns(features), "class_final"))
    classes = features.groupBy(SPECIES_KEY).agg(
        first_row["class_final"].alias("class_final")
    )
    keyed = scores.withColumn(SPECIES_KEY, name_key(col("scientific_name")))
    joined = lookup_join(
        keyed, classes, SPECIES_KEY, salt=find_salt(keyed, SPECIES_KEY, ["score_id"])
    )
    enriched = joined.withColumn("class_final", fill_unknown_taxon(col("class_final")))
    return evaluate(
        enriched, ["model", "class_final"], fit_slicer(scores, "probability")
    ).select(
        "model",
        "class_final",
        (col("n_positive") + col("n_negative")).alias("n_scores"),
        col("n_positive").alias("n_threatened"),
        col("fn").alias("n_missed"),
        "recall",
        "roc_auc",
    )


def prediction_agreement(predictions: DataFrame) -> DataFrame:
    """Compute how often ``predicted`` matches the recorded label in each category."""
    counts = predictions.agg(
        counts_by_category().alias("n_species"),
        counts_by_category(col("predicted") == col(LABEL_COLUMN)).alias("n_agree"),
    )
    return explode_category_counts(counts, "n_species", "n_agree").select(
        "category_final",
        threat_label(col("category_final")).alias(LABEL_COLUMN),
        "n_species",
        "n_agree",
        (col("n_species") - col("n_agree")).alias("n_differ"),
        try_divide("n_agree", "n_species").alias("agreement_rate"),
    )
