"""Reports on the feature table: overview, threat by taxon, and threat by range size."""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.domain import TAXON_LEVELS, THREATENED_STATUS
from taxonrisk.operators import countries, overview, range_size, taxonomy
from taxonrisk.operators.sightings import extract_valid_sightings
from taxonrisk.operators.taxonomy import RANKED_LEVELS
from taxonrisk.plans.dashboard import refresh_dashboard
from taxonrisk.queries.features import (
    labelled,
    materialize_feature_table,
    load_with_range_features,
    load_with_sighting_features,
)
from taxonrisk.runtime import materialize, create_scratch_dir
from taxonrisk.sources.tables import read_table


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview KPIs as numeric values and formatted strings."""
    return overview.overview_kpis(load_with_range_features(spark, folder, "class"))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the species in each conservation category."""
    return overview.category_distribution(labelled(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories and labels by frequency to check class balance before training."""
    return overview.value_counts(labelled(spark, folder))


def status_by_top_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the category distribution of each of the ten largest taxonomic classes."""
    return taxonomy.status_by_top_class(labelled(spark, folder, "class"))


def group_threat_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the species count and threatened share per class, order, family and genus."""
    return taxonomy.group_threat_rates(labelled(spark, folder, *TAXON_LEVELS))


def top_threatened_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 orders by threatened share, among those with at least 50 species."""
    return taxonomy.top_threatened_orders(labelled(spark, folder, "order"))


def top_threatened_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 classes and top 20 orders by threatened share (minimum 50 species)."""
    return taxonomy.top_threatened_groups(labelled(spark, folder, *RANKED_LEVELS))


def most_threatened_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most threatened class and order at each minimum group size from 10 to 500."""
    return taxonomy.most_threatened_group(labelled(spark, folder, *RANKED_LEVELS))


def group_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each of the most threatened classes and orders by category."""
    return taxonomy.group_composition(labelled(spark, folder, *RANKED_LEVELS))


def most_threatened_order_species(spark: SparkSession, folder: str) -> DataFrame:
    """List the species in the top-ranked order of :func:`top_threatened_groups` for drill-down."""
    species = materialize(labelled(spark, folder, "order", "family"))
    top_order = taxonomy.top_threatened_groups(species, ["order"], top=1).first()
    order_species = taxonomy.filter_group(
        species, {"order": top_order.taxon if top_order else None}
    )
    return order_species.select(
        "row_id", "scientific_name", "order_final", "family_final", "category_final"
    )


def country_threat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count species per country: all sighted, threatened, and threatened sighted only there."""
    sightings = extract_valid_sightings(read_table(spark, folder, "occurrences"))
    return countries.country_threat_profile(labelled(spark, folder), sightings)


def taxonomy_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the valid class, order and family combinations for drill-downs and scenarios."""
    return taxonomy.taxonomy_domains(
        labelled(spark, folder, "class", "order", "family")
    )


def range_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each species with a mapped range to a range size quintile."""
    return range_size.range_quantile_bins(load_with_range_features(spark, folder))


def range_bucket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the threatened percentage per range size quintile."""
    return range_size.range_bucket_profile(load_with_range_features(spark, folder))


def approx_range_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the threatened percentage per approximate range size quintile, in fewer passes."""
    return range_size.approx_range_buckets(load_with_range_features(spark, folder))


def range_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the threatened percentages of the lowest and highest range size quintiles."""
    return range_size.range_extremes(range_bucket_profile(spark, folder))


def range_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of log range size for threatened and non-threatened species."""
    return range_size.range_histogram(load_with_range_features(spark, folder))


def mapped_species_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threatened species that have a mapped range."""
    mapped_species = range_size.mapped_species_by_status(
        load_with_range_features(spark, folder), [THREATENED_STATUS]
    )
    return mapped_species.select(
        "row_id", "scientific_name", "category_final", "status", "log_range_area"
    )


def range_display_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 12,000 species with a mapped range for plotting."""
    return range_size.range_display_sample(load_with_range_features(spark, folder))


def range_buckets_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the threatened percentage per range size quintile, binning each class separately."""
    return range_size.range_buckets_by_class(
        load_with_range_features(spark, folder, "class")
    )


def sighting_spread_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the threatened percentage per quintile of the geographic spread of sightings."""
    return range_size.sighting_spread_profile(
        load_with_sighting_features(spark, folder)
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard from the materialized feature table and return each panel's size."""
    return refresh_dashboard(
        spark, materialize_feature_table(spark, folder), create_scratch_dir(spark)
    )
