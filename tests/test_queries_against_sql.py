"""Every query that SQL can state returns the rows and column types of that SQL."""

import pytest

from taxonrisk.queries import (
    features,
    features_sql,
    learning,
    learning_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    searches,
    searches_sql,
)
from taxonrisk.runtime import run_concurrently
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (features.union_range_sources, features_sql.UNION_RANGE_SOURCES),
    (features.range_rollup, features_sql.RANGE_ROLLUP),
    (features.valid_occurrences, features_sql.VALID_OCCURRENCES),
    (features.occurrence_rollup, features_sql.OCCURRENCE_ROLLUP),
    (features.backfill_attributes, features_sql.BACKFILL_ATTRIBUTES),
    (features.feature_table, features_sql.FEATURE_TABLE),
    (
        features.feature_table_without_occurrences,
        features_sql.FEATURE_TABLE_WITHOUT_OCCURRENCES,
    ),
    (features.feature_table_without_ranges, features_sql.FEATURE_TABLE_WITHOUT_RANGES),
    (features.feature_table_export, features_sql.FEATURE_TABLE_EXPORT),
    (reports.overview_kpis, reports_sql.OVERVIEW_KPIS),
    (reports.category_distribution, reports_sql.CATEGORY_DISTRIBUTION),
    (reports.value_counts, reports_sql.VALUE_COUNTS),
    (reports.status_by_top_class, reports_sql.STATUS_BY_TOP_CLASS),
    (reports.group_threat_rates, reports_sql.GROUP_THREAT_RATES),
    (reports.top_threatened_orders, reports_sql.TOP_THREATENED_ORDERS),
    (reports.top_threatened_groups, reports_sql.TOP_THREATENED_GROUPS),
    (reports.most_threatened_group, reports_sql.MOST_THREATENED_GROUP),
    (reports.group_composition, reports_sql.GROUP_COMPOSITION),
    (reports.most_threatened_order_species, reports_sql.MOST_THREATENED_ORDER_SPECIES),
    (reports.country_threat_profile, reports_sql.COUNTRY_THREAT_PROFILE),
    (reports.taxonomy_domains, reports_sql.TAXONOMY_DOMAINS),
    (reports.range_quantile_bins, reports_sql.RANGE_QUANTILE_BINS),
    (reports.range_bucket_profile, reports_sql.RANGE_BUCKET_PROFILE),
    (reports.range_extremes, reports_sql.RANGE_EXTREMES),
    (reports.range_histogram, reports_sql.RANGE_HISTOGRAM),
    (reports.mapped_species_by_status, reports_sql.MAPPED_SPECIES_BY_STATUS),
    (reports.range_buckets_by_class, reports_sql.RANGE_BUCKETS_BY_CLASS),
    (reports.sighting_spread_profile, reports_sql.SIGHTING_SPREAD_PROFILE),
    (reports.dashboard_refresh, reports_sql.DASHBOARD_PANEL_SIZES),
    (searches.search_names, searches_sql.SEARCH_NAMES),
    (searches.search_first_matches, searches_sql.SEARCH_FIRST_MATCHES),
    (searches.species_lookup, searches_sql.SPECIES_LOOKUP),
    (scores.binary_metrics, scores_sql.BINARY_METRICS),
    (scores.roc_auc, scores_sql.ROC_AUC),
    (scores.classification_report, scores_sql.CLASSIFICATION_REPORT),
    (scores.confusion_matrix, scores_sql.CONFUSION_MATRIX),
    (scores.unpivot_metrics, scores_sql.UNPIVOT_METRICS),
    (scores.threshold_sweep, scores_sql.THRESHOLD_SWEEP),
    (scores.metrics_by_class, scores_sql.METRICS_BY_CLASS),
    (learning.model_input, learning_sql.MODEL_INPUT),
    (learning.one_hot_encode, learning_sql.ONE_HOT_ENCODE),
    (learning.standardize_numeric, learning_sql.STANDARDIZE_NUMERIC),
    (learning.balanced_weights, learning_sql.BALANCED_WEIGHTS),
    (learning.majority_baseline, learning_sql.MAJORITY_BASELINE),
    (learning.scenario_validation, learning_sql.SCENARIO_VALIDATION),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_on_sample_awkward_and_empty_tables(
    spark, sample_folder, awkward_folder, empty_folder, query, sql
):
    def check(folder: str) -> None:
        assert_matches_sql(query(spark, folder), sql, folder)

    run_concurrently(
        spark,
        {
            "sample": lambda: check(sample_folder),
            "awkward": lambda: check(awkward_folder),
            "empty": lambda: check(empty_folder),
        },
    )
