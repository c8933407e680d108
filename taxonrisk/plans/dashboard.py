"""Build the dashboard tables from the feature table and the model comparison results."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from taxonrisk.domain import STATUSES
from taxonrisk.operators import overview, range_size, taxonomy
from taxonrisk.operators.metrics import METRICS, unpivot_metrics
from taxonrisk.operators.schema import stack
from taxonrisk.plans.feature_export import load_features
from taxonrisk.runtime import run_concurrently, create_small_df, temporary_scratch
from taxonrisk.sources.tables import input_exists, read_csv, write_table


def read_model_results(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the published model comparison, or return an empty DataFrame if it is missing."""
    if path and input_exists(spark, path):
        return read_csv(spark, path).select(
            "model", *[col(m).cast("double") for m in METRICS]
        )
    return create_small_df(
        spark, [], ", ".join(["model string", *[f"{m} double" for m in METRICS]])
    )


def refresh_dashboard(
    spark: SparkSession,
    feature_table: str,
    output_folder: str,
    model_results: str | None = None,
    min_group_size: int = taxonomy.MIN_GROUP_SIZE,
    statuses: Collection[str] = STATUSES,
) -> DataFrame:
    """Write one table per dashboard panel from the feature table at ``feature_table``.

    The histogram is filtered to species in ``statuses``. Returns one summary row per written
    ``panel``, with its ``n_rows`` and, for panels that count species, the species total.
    """
    features = load_features(spark, feature_table)
    group_kwargs = {"min_species": min_group_size}
    panel_builders = {
        "range_bucket_profile": range_size.range_bucket_profile,
        "range_histogram": partial(range_size.range_histogram, statuses=statuses),
        "overview_kpis": overview.overview_kpis,
        "category_distribution": overview.category_distribution,
        "top_threatened_groups": partial(
            taxonomy.top_threatened_groups, **group_kwargs
        ),
        "group_composition": partial(taxonomy.group_composition, **group_kwargs),
        "taxonomy_domains": taxonomy.taxonomy_domains,
        "model_metrics": lambda _: unpivot_metrics(
            read_model_results(spark, model_results)
        ),
    }

    def write_panel(name: str) -> DataFrame:
        return write_table(panel_builders[name](features), output_folder, name)

    with temporary_scratch(spark):
        panels = run_concurrently(
            spark, {name: partial(write_panel, name) for name in panel_builders}
        )
    extremes = range_size.range_extremes(panels["range_bucket_profile"])
    panels["range_extremes"] = write_table(extremes, output_folder, "range_extremes")
    return stack(_summarize_panel(name, panel) for name, panel in panels.items())


def _summarize_panel(name: str, panel: DataFrame) -> DataFrame:
    has_species_count = "n_species" in panel.columns
    total = coalesce(F.sum("n_species"), lit(0)) if has_species_count else lit(None)
    return panel.agg(
        lit(name).alias("panel"),
        count("*").alias("n_rows"),
        total.cast("long").alias("total_species"),
    )
