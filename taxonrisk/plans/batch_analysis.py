"""End-to-end batch job that builds the dataset, reports and models from a raw data folder."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, try_divide

from taxonrisk.domain import LABEL_COLUMN, THREATENED_CATEGORIES
from taxonrisk.operators import range_size, taxonomy
from taxonrisk.operators.schema import stack
from taxonrisk.plans.feature_export import publish_features
from taxonrisk.plans.ingest import build_from_files
from taxonrisk.plans.training import compare_models
from taxonrisk.runtime import run_concurrently
from taxonrisk.sources.deliveries import DeliveryLayout
from taxonrisk.sources.tables import write_table

_REPORTS = {
    "status_by_top_class": taxonomy.status_by_top_class,
    "top_threatened_orders": taxonomy.top_threatened_orders,
    "range_bucket_profile": range_size.range_bucket_profile,
}


def run_batch_analysis(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    layout: DeliveryLayout = DeliveryLayout(),
) -> DataFrame:
    """Write all results to ``output_folder`` and return a summary with one row per reported item.

    The feature table is written first, so that it is preserved if a later step fails.
    """
    features = build_from_files(spark, data_folder, output_folder, layout)

    def write_report(name: str) -> DataFrame:
        return write_table(_REPORTS[name](features), output_folder, name)

    outputs = run_concurrently(
        spark,
        {
            "models": partial(compare_models, features, output_folder),
            "dataset": partial(publish_features, features, output_folder),
            **{name: partial(write_report, name) for name in _REPORTS},
        },
    )
    return _build_summary(features, outputs)


def _build_summary(features: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    def build_columns(
        report: str, item: Column, n_rows: Column, rate: Column
    ) -> list[Column]:
        return [
            lit(report).alias("report"),
            item.cast("string").alias("item"),
            n_rows.alias("n_rows"),
            rate.alias("threatened_rate"),
        ]

    classes = outputs["status_by_top_class"]
    buckets = outputs["range_bucket_profile"]
    models = outputs["models"]
    top_orders = outputs["top_threatened_orders"].select(
        col("order_final").alias("taxon")
    )
    orders = taxonomy.group_threat_rates(features, ["order"]).join(
        top_orders, "taxon", "left_semi"
    )
    class_rate = sum(classes[f"share_{code.lower()}"] for code in THREATENED_CATEGORIES)
    bucket_rate = buckets.threatened_percentage / 100
    test_rate = try_divide(models.n_test_threatened, models.n_test)
    return stack(
        [
            features.agg(
                *build_columns("dataset", lit("all"), count("*"), avg(LABEL_COLUMN))
            ),
            classes.select(
                *build_columns(
                    "top_class", classes.class_final, classes.n_rows, class_rate
                )
            ),
            orders.select(
                *build_columns(
                    "top_order", orders.taxon, orders.n_rows, orders.threatened_rate
                )
            ),
            buckets.select(
                *build_columns(
                    "range_bucket", buckets.bin, buckets.n_species, bucket_rate
                )
            ),
            models.select(
                *build_columns("model", models.model, models.n_test, test_rate),
                "roc_auc",
            ),
        ]
    )
