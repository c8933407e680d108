"""Queries for each stage of the feature build and for the full feature table.

Source tables: ``species_catalogue``, ``range_records``, ``basin_ranges`` and ``occurrences``.
"""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.domain import SPECIES_KEY, LABEL_COLUMN
from taxonrisk.operators import features, ranges, sightings
from taxonrisk.plans.feature_build import (
    FEATURE_TABLE,
    SIGHTING_TABLE,
    Sources,
    build_feature_table,
    read_range_tables,
)
from taxonrisk.plans.feature_export import publish_features, read_published_features
from taxonrisk.runtime import create_scratch_dir
from taxonrisk.sources.tables import read_table, table_path

RANGE_FEATURES = (
    *features.BACKFILL_COLUMNS.values(),
    LABEL_COLUMN,
    *features.RANGE_SIZES,
    *ranges.HABITATS.values(),
    "yrcompiled",
    *(f"log_{name}" for name in features.RANGE_SIZES),
)
SIGHTING_FEATURES = (
    *features.SIGHTING_SIZES,
    *(f"log_{name}" for name in features.SIGHTING_SIZES),
)


def labelled(spark: SparkSession, folder: str, *levels: str) -> DataFrame:
    """Load the feature rows with their category, label and the given taxonomy ``levels``."""
    return Sources.from_tables(spark, folder, sighting_table=None).labelled(levels)


def load_with_range_features(
    spark: SparkSession, folder: str, *levels: str
) -> DataFrame:
    """Load the :func:`labelled` rows with the numeric range features."""
    return Sources.from_tables(spark, folder, sighting_table=None).measured(levels)


def load_with_sighting_features(
    spark: SparkSession, folder: str, *levels: str
) -> DataFrame:
    """Load the same rows as :func:`load_with_range_features`, with sighting features added."""
    return Sources.from_tables(spark, folder).measured(levels)


def materialize_feature_table(spark: SparkSession, folder: str) -> str:
    """Build the full feature table in scratch space and return its path."""
    scratch_dir = create_scratch_dir(spark)
    build_feature_table(Sources.from_tables(spark, folder), scratch_dir)
    return table_path(scratch_dir, FEATURE_TABLE)


def union_range_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union both range tables into a common schema, with species keys and parsed values."""
    return read_range_tables(spark, folder)


def range_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate by species: attribute modes, total size, record count, habitats and latest year."""
    return ranges.range_rollup(read_range_tables(spark, folder))


def valid_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sightings with numeric latitude and longitude, typed and keyed by species."""
    occurrences = read_table(spark, folder, SIGHTING_TABLE)
    valid_sightings = sightings.extract_valid_sightings(
        occurrences, keep=["occurrence_id"]
    )
    return valid_sightings.withColumnRenamed("country", "countrycode")


def occurrence_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valid sightings by species: count, countries, bounding box and geographic spread."""
    valid_sightings = sightings.extract_valid_sightings(
        read_table(spark, folder, SIGHTING_TABLE)
    )
    return sightings.sighting_rollup(valid_sightings)


def approx_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cheaper sighting rollup using an approximate distinct count of countries."""
    valid_sightings = sightings.extract_valid_sightings(
        read_table(spark, folder, SIGHTING_TABLE)
    )
    return sightings.approx_sighting_rollup(valid_sightings).select(
        SPECIES_KEY, "gbif_occurrence_count", "approx_country_count", "gbif_geo_spread"
    )


def backfill_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each catalogue row's values backfilled from ranges and whether the row is retained."""
    sources = Sources.from_tables(spark, folder, sighting_table=None)
    return features.backfill_report(sources.catalogue, sources.range_records)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full labelled feature table used by all reports and models."""
    return build_feature_table(
        Sources.from_tables(spark, folder), create_scratch_dir(spark)
    )


def feature_table_without_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table as if the expected sightings table were missing."""
    sources = Sources.from_tables(
        spark, folder, sighting_table="undelivered_occurrences"
    )
    table = build_feature_table(sources, create_scratch_dir(spark))
    return table.select("row_id", "scientific_name", SPECIES_KEY, *RANGE_FEATURES)


def feature_table_without_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the catalogue and sightings only; all range features are 0."""
    sources = Sources.from_tables(spark, folder, range_tables=())
    table = build_feature_table(sources, create_scratch_dir(spark))
    return table.select(
        "row_id", "scientific_name", SPECIES_KEY, *RANGE_FEATURES, *SIGHTING_FEATURES
    )


def feature_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feature table to CSV and read back the dashboard columns."""
    table = Sources.from_tables(spark, folder).features()
    return read_published_features(
        spark, publish_features(table, create_scratch_dir(spark))
    )
