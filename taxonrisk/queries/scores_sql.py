"""DuckDB SQL for the evaluation of logged scores."""

from taxonrisk.queries.features_sql import WITH_FEATURES, name_key_sql

SCORES = """(
    SELECT *, recorded_category IN ('VU', 'EN', 'CR') AS positive
    FROM score_log
    WHERE probability BETWEEN 0 AND 1 AND recorded_category IN ('LC', 'NT', 'VU', 'EN', 'CR')
)"""

_CLASS_METRIC_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
BINARY_METRIC_EXPRS = f"""
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy, {_CLASS_METRIC_EXPRS}
"""


def _confusion_counts_sql(predicted_positive: str) -> str:
    return f"""
    count(*) FILTER (positive AND {predicted_positive}) AS tp,
    count(*) FILTER (NOT positive AND {predicted_positive}) AS fp,
    count(*) FILTER (positive AND NOT {predicted_positive}) AS fn,
    count(*) FILTER (NOT positive AND NOT {predicted_positive}) AS tn
    """


def _rank_sum_auc_sql(scores: str, group_by: str) -> str:
    """Build SQL that computes ROC AUC from the positives' mid-ranks (Mann-Whitney U)."""
    return f"""
    SELECT {group_by}, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative,
           (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mid_rank
        FROM {scores}
    )
    GROUP BY {group_by}
    """


BINARY_METRICS = f"""
SELECT model, {_confusion_counts_sql("probability > 0.5")}, {BINARY_METRIC_EXPRS} FROM {SCORES} GROUP BY model
"""

ROC_AUC = _rank_sum_auc_sql(SCORES, "model")

CLASSIFICATION_REPORT = f"""
WITH counts AS ({BINARY_METRICS}),
classes AS (
    SELECT model, line, {_CLASS_METRIC_EXPRS}, tp + fn AS support
    FROM (
        SELECT model, 'Threatened' AS line, tp, fp, fn FROM counts
        UNION ALL
        SELECT model, 'Not Threatened', tn, fn, fp FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT model, 'accuracy', accuracy, accuracy, accuracy, tp + fp + fn + tn FROM counts
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
"""

CONFUSION_MATRIX = f"""
SELECT model, actual, predicted,
       count(*) FILTER (positive::INT = actual AND (probability > 0.5)::INT = predicted) AS n_rows,
       coalesce(n_rows / nullif(count(*) FILTER (positive::INT = actual), 0), 0) AS share
FROM {SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
GROUP BY 1, 2, 3
"""

UNPIVOT_METRICS = f"""
SELECT model, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
       unnest([accuracy, precision, recall, f1, coalesce(roc_auc, 0)]) AS score
FROM ({BINARY_METRICS}) JOIN ({ROC_AUC}) USING (model)
"""

THRESHOLD_SWEEP = f"""
SELECT model, pct::INT AS threshold_pct, {_confusion_counts_sql("probability >= pct / 100")}, {_CLASS_METRIC_EXPRS}
FROM {SCORES}, generate_series(0, 100, 5) AS thresholds(pct)
GROUP BY 1, 2
"""

METRICS_BY_CLASS = f"""
{WITH_FEATURES},
first_rows AS (
    SELECT scientific_name_clean, class_final FROM features
    QUALIFY row_number() OVER (PARTITION BY scientific_name_clean ORDER BY row_id) = 1
),
classified AS (
    SELECT model, coalesce(class_final, 'Unknown') AS class_final, positive, probability
    FROM {SCORES} LEFT JOIN first_rows ON scientific_name_clean = {name_key_sql("scientific_name")}
),
counts AS (
    SELECT model, class_final, {_confusion_counts_sql("probability > 0.5")}, {_CLASS_METRIC_EXPRS}
    FROM classified GROUP BY 1, 2
)
SELECT model, class_final, n_positive + n_negative AS n_scores, n_positive AS n_threatened,
       fn AS n_missed, recall, roc_auc
FROM counts JOIN ({_rank_sum_auc_sql("classified", "model, class_final")}) USING (model, class_final)
"""
