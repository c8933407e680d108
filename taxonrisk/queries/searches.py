"""Name searches over the feature table, as a single query or in batch from ``search_requests``."""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.operators import search
from taxonrisk.plans.serving import species_profiles
from taxonrisk.queries.features import labelled, load_with_sighting_features
from taxonrisk.sources.tables import read_table


def search_names(
    spark: SparkSession, folder: str, query: str = " Turtle "
) -> DataFrame:
    """Return all species whose scientific or common name contains ``query``."""
    return search.search_names(labelled(spark, folder), query).select(
        "row_id",
        "scientific_name",
        "main_common_name",
        "display_name",
        "category_final",
    )


def search_first_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 30 matches for each search request, in catalogue order."""
    requests = read_table(spark, folder, "search_requests")
    matches = search.batch_search(labelled(spark, folder), requests)
    return matches.select("request_id", "hit_no", "row_id", "display_name")


def species_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile and model inputs for each species requested by display name."""
    features = load_with_sighting_features(spark, folder, "class", "order", "family")
    return species_profiles(features, read_table(spark, folder, "search_requests"))
