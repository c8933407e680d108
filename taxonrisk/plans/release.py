"""Publish all dashboard artifacts from a raw data folder."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonrisk.domain import STATUSES
from taxonrisk.models.inputs import TAXON_INPUTS, numeric_inputs
from taxonrisk.operators.schema import stack
from taxonrisk.operators.taxonomy import MIN_GROUP_SIZE
from taxonrisk.plans.batch_analysis import run_batch_analysis
from taxonrisk.plans.dashboard import refresh_dashboard
from taxonrisk.plans.feature_export import FINAL_DATASET, load_features
from taxonrisk.plans.training import MODEL_RESULTS_TABLE, train_serving_model
from taxonrisk.runtime import run_concurrently, create_scratch_dir, temporary_scratch
from taxonrisk.sources.deliveries import DeliveryLayout
from taxonrisk.sources.tables import csv_path, read_table, table_path, write_table

PANELS_FOLDER = "panels"
SERVING_METADATA_TABLE = "serving_model"


def publish_release(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    min_group_size: int = MIN_GROUP_SIZE,
    statuses: Collection[str] = STATUSES,
    layout: DeliveryLayout = DeliveryLayout(),
) -> DataFrame:
    """Run the batch analysis, then train the random forest and build the panels from its dataset.

    Overwrites the outputs of any previous release. Returns the :func:`describe_release` summary.
    """
    with temporary_scratch(spark):
        run_batch_analysis(spark, data_folder, output_folder, layout)
        # All downstream jobs use the published CSV, so stage it to parse it only once.
        staging_dir = create_scratch_dir(spark)
        published = load_features(spark, csv_path(output_folder, FINAL_DATASET))
        inputs = (
            *TAXON_INPUTS,
            *numeric_inputs(write_table(published, staging_dir, FINAL_DATASET)),
        )
        dataset_path = table_path(staging_dir, FINAL_DATASET)
        dashboard_args = (
            csv_path(output_folder, MODEL_RESULTS_TABLE),
            min_group_size,
            statuses,
        )
        panels_path = f"{output_folder}/{PANELS_FOLDER}"
        jobs = {
            "forest": partial(
                train_serving_model, spark, dataset_path, output_folder, inputs
            ),
            "panels": partial(
                refresh_dashboard, spark, dataset_path, panels_path, *dashboard_args
            ),
        }
        write_table(
            run_concurrently(spark, jobs)["forest"],
            output_folder,
            SERVING_METADATA_TABLE,
        )
    return describe_release(spark, output_folder)


def describe_release(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the key metrics of a published release, one row per ``part`` and ``item``."""
    read_panel = partial(read_table, spark, f"{folder}/{PANELS_FOLDER}")
    bins = read_panel("range_histogram").groupBy("bin_index", "bin_start")
    parts = [
        read_panel("category_distribution").selectExpr(
            "'category' AS part", "category_final AS item", "n_species"
        ),
        read_panel("top_threatened_groups").selectExpr(
            "taxon_level AS part",
            "taxon AS item",
            "n_species",
            "threatened_pct AS figure",
        ),
        bins.agg(F.sum("n_species").alias("n_species")).selectExpr(
            "'histogram' AS part",
            "string(bin_index) AS item",
            "n_species",
            "bin_start AS figure",
        ),
        read_panel("model_metrics").selectExpr(
            "'metric' AS part", "model || '/' || metric AS item", "score"
        ),
        read_table(spark, folder, SERVING_METADATA_TABLE).selectExpr(
            "'serving' AS part", "'test_roc_auc' AS item", "test_roc_auc AS score"
        ),
    ]
    return stack(parts)
