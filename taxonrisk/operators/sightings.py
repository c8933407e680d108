"""Validate field sightings and roll them up to one row per species.

Sightings are aggregated by species and country, then by species. Partial aggregation limits skew:
even for a species with a third of all rows, each task emits one row per country. The partial
aggregates are additive, so they can be merged across files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    size,
)

from taxonrisk.domain import SPECIES_KEY, InputError
from taxonrisk.functions.text import is_number, name_key, normalize_header
from taxonrisk.operators.schema import normalize_columns, resolve_synonyms

# Column roles in a sighting export and their accepted headers, in priority order.
SIGHTING_ROLES = {
    "species": ("species", "scientificname", "scientific_name"),
    "latitude": ("decimallatitude", "decimal_latitude", "latitude", "lat"),
    "longitude": ("decimallongitude", "decimal_longitude", "longitude", "lon"),
    "country": ("country", "countrycode"),
}

# Column that stores each species' distinct countries in a running rollup.
COUNTRIES_COL = "gbif_countries"


def resolve_sighting_roles(source: DataFrame) -> dict[str, str]:
    """Map each column role to its normalized header in ``source``, omitting unmatched roles."""
    return resolve_synonyms(
        [normalize_header(name) for name in source.columns], SIGHTING_ROLES
    )


def has_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are numeric. Their bounds are not validated."""
    return is_number(latitude) & is_number(longitude)


def extract_valid_sightings(source: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, the join key, coordinates and country from sightings with numeric coordinates.

    A source that is missing a coordinate column only contributes to counts: all its rows are kept,
    with null coordinates and country.
    """
    roles = {
        role: col(header) for role, header in resolve_sighting_roles(source).items()
    }
    if "species" not in roles:
        raise InputError("the sightings have no species column")
    source = normalize_columns(source)
    if "latitude" in roles and "longitude" in roles:
        source = source.filter(has_coordinates(roles["latitude"], roles["longitude"]))
    else:
        roles = {"species": roles["species"]}
    null_value = lit(None)
    return source.select(
        *keep,
        name_key(roles["species"]).alias(SPECIES_KEY),
        roles.get("latitude", null_value).try_cast("double").alias("latitude"),
        roles.get("longitude", null_value).try_cast("double").alias("longitude"),
        roles.get("country", null_value).cast("string").alias("country"),
    )


def _count_and_bounds_aggs() -> list[Column]:
    return [
        count("*").alias("gbif_occurrence_count"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    ]


def _merge_count_and_bounds_aggs() -> list[Column]:
    return [
        F.sum("gbif_occurrence_count").alias("gbif_occurrence_count"),
        *[F.min(bound).alias(bound) for bound in ("lat_min", "lon_min")],
        *[F.max(bound).alias(bound) for bound in ("lat_max", "lon_max")],
    ]


def _with_geo_spread(species: DataFrame, *country_columns: Column | str) -> DataFrame:
    """Add each bounding box's height, width and planar area in square degrees."""
    height = col("lat_max") - col("lat_min")
    width = col("lon_max") - col("lon_min")
    return species.select(
        SPECIES_KEY,
        "gbif_occurrence_count",
        *country_columns,
        *("lat_min", "lat_max", "lon_min", "lon_max"),
        height.alias("gbif_lat_range"),
        width.alias("gbif_lon_range"),
        coalesce(height * width, lit(0.0)).alias("gbif_geo_spread"),
    )


def preaggregate_sightings(sightings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute count and bounding box by species, country and ``per``, skipping null species keys."""
    keyed_sightings = sightings.filter(col(SPECIES_KEY).isNotNull())
    return keyed_sightings.groupBy(*per, SPECIES_KEY, "country").agg(
        *_count_and_bounds_aggs()
    )


def merge_sighting_partials(partials: DataFrame) -> DataFrame:
    """Merge the unioned partial aggregates of several deliveries by species and country."""
    return partials.groupBy(SPECIES_KEY, "country").agg(*_merge_count_and_bounds_aggs())


def rollup_sighting_partials(partials: DataFrame) -> DataFrame:
    """Roll up to one row per species. ``partials`` must be unique by species and country."""
    species = partials.groupBy(SPECIES_KEY).agg(
        count("country").alias("gbif_country_count"), *_merge_count_and_bounds_aggs()
    )
    return _with_geo_spread(species, "gbif_country_count")


def sighting_rollup(sightings: DataFrame) -> DataFrame:
    """Compute sighting and distinct country counts, bounding box and geographic spread per species."""
    return rollup_sighting_partials(preaggregate_sightings(sightings))


def running_sighting_rollup(sightings: DataFrame) -> DataFrame:
    """Compute :func:`sighting_rollup` in a form that supports incremental updates.

    Uses a single aggregation, as required for streaming, and keeps each species' distinct
    countries in :data:`COUNTRIES_COL`.
    """
    grouped = sightings.filter(col(SPECIES_KEY).isNotNull()).groupBy(SPECIES_KEY)
    return _finalize_running_rollup(
        grouped.agg(
            collect_set("country").alias(COUNTRIES_COL), *_count_and_bounds_aggs()
        )
    )


def merge_running_rollups(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two :func:`running_sighting_rollup` results into one covering all their sightings."""
    countries = array_distinct(flatten(collect_list(COUNTRIES_COL))).alias(
        COUNTRIES_COL
    )
    grouped = existing.unionByName(incoming).groupBy(SPECIES_KEY)
    return _finalize_running_rollup(
        grouped.agg(countries, *_merge_count_and_bounds_aggs())
    )


def _finalize_running_rollup(species: DataFrame) -> DataFrame:
    country_count = size(COUNTRIES_COL).cast("long").alias("gbif_country_count")
    return _with_geo_spread(species, country_count, COUNTRIES_COL)


def approx_sighting_rollup(sightings: DataFrame) -> DataFrame:
    """Compute :func:`sighting_rollup` in one shuffle instead of two, approximating the country count.

    The HyperLogLog sketch takes a few bytes for a species with few countries, and at most 4 kB.
    """
    # Sketches ignore empty strings, so append a suffix to count them as a distinct country.
    country_sketch = hll_sketch_agg(concat("country", lit(".")), 12)
    species = (
        sightings.filter(col(SPECIES_KEY).isNotNull())
        .groupBy(SPECIES_KEY)
        .agg(
            hll_sketch_estimate(country_sketch).alias("approx_country_count"),
            *_count_and_bounds_aggs(),
        )
    )
    return _with_geo_spread(species, "approx_country_count")
