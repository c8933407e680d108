"""Build the feature table: assessed catalogue rows with labels, range and sighting features."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from taxonrisk.domain import (
    DATA_DEFICIENT,
    SPECIES_KEY,
    LABEL_COLUMN,
    MODELLED_CATEGORIES,
    TAXON_LEVELS,
    get_row_id_columns,
)
from taxonrisk.functions.categories import is_modelled, threat_label
from taxonrisk.functions.numeric import log_size, zero_if_missing
from taxonrisk.functions.text import name_key
from taxonrisk.operators.joins import Salt, find_salt, lookup_join, bloom_semi_join
from taxonrisk.operators.ranges import HABITATS, MODE_ATTRIBUTES, attribute_modes
from taxonrisk.operators.schema import (
    normalize_columns,
    require_columns,
    select_columns,
    stack,
)
from taxonrisk.runtime import materialize

# Catalogue columns whose nulls are backfilled from range records, mapped to their output names.
BACKFILL_COLUMNS = {"category": "category_final"} | {
    f"{level}_name": f"{level}_final" for level in TAXON_LEVELS
}
REQUIRED_CATALOGUE_COLUMNS = ("scientific_name", *BACKFILL_COLUMNS)

# Measures that span orders of magnitude; each also gets a log_ column.
RANGE_SIZES = ("range_area", "range_length", "num_spatial_records")
SIGHTING_SIZES = ("gbif_occurrence_count", "gbif_country_count", "gbif_geo_spread")


def join_species_features(
    range_features: DataFrame, sighting_features: DataFrame | None
) -> DataFrame:
    """Full outer join the range and sighting rollups into one row per species.

    Both are unique on and already partitioned by the species key, so this join needs no shuffle,
    and the wide, possibly skewed catalogue needs one join instead of two. The catalogue join gets
    a sort-merge hint: both sides grow with the data, and Spark would otherwise choose a strategy
    from their compressed size.
    """
    if sighting_features is not None:
        range_features = range_features.join(sighting_features, SPECIES_KEY, "full")
    return range_features.hint("merge")


def _with_join_key(catalogue: DataFrame) -> DataFrame:
    catalogue = normalize_columns(catalogue)
    require_columns(catalogue, REQUIRED_CATALOGUE_COLUMNS, "the catalogue")
    return catalogue.withColumn(SPECIES_KEY, name_key(col("scientific_name")))


def find_name_salt(df: DataFrame) -> Salt | None:
    """Compute the join salt for skewed species keys in the catalogue."""
    return find_salt(df, SPECIES_KEY, get_row_id_columns(df, required=False))


def _join_features(
    df: DataFrame, species_features: DataFrame, salt: Salt | None
) -> DataFrame:
    """Join species features, renaming conflicting catalogue columns to ``catalogue_<name>``."""
    for name in set(df.columns) & set(species_features.columns) - {SPECIES_KEY}:
        df = df.withColumnRenamed(name, f"catalogue_{name}")
    return lookup_join(df, species_features, SPECIES_KEY, salt=salt)


def _backfill_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            BACKFILL_COLUMNS[name]: coalesce(name, MODE_ATTRIBUTES[name])
            for name in attributes
        }
    )


def _filter_and_label(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    category = col("category_final")
    return df.filter(category.isin(*categories)).withColumn(
        LABEL_COLUMN, threat_label(category)
    )


def _with_size_features(
    df: DataFrame, size_cols: Sequence[str], other_cols: Sequence[str] = ()
) -> DataFrame:
    imputed = {name: zero_if_missing(col(name)) for name in (*size_cols, *other_cols)}
    return df.withColumns(
        imputed | {f"log_{name}": log_size(col(name)) for name in size_cols}
    )


def _with_range_sizes(df: DataFrame) -> DataFrame:
    return _with_size_features(df, RANGE_SIZES, [*HABITATS.values(), "yrcompiled"])


def with_sighting_sizes(df: DataFrame) -> DataFrame:
    """Fill missing sighting counts and spreads with 0, and add the log of each."""
    return _with_size_features(df, SIGHTING_SIZES)


def enrich_catalogue(catalogue: DataFrame, species_features: DataFrame) -> DataFrame:
    """Add the join key, ``species_features`` and ``*_final`` columns to every catalogue row.

    Each final column holds the catalogue value, falling back to the mode of the range records when
    null. One is added for each attribute with a mode column in ``species_features``.
    """
    attributes = [
        name
        for name in BACKFILL_COLUMNS
        if MODE_ATTRIBUTES[name] in species_features.columns
    ]
    keyed = _with_join_key(catalogue)
    return _backfill_attributes(
        _join_features(keyed, species_features, find_name_salt(keyed)), attributes
    )


def feature_table(
    catalogue: DataFrame,
    range_features: DataFrame,
    sighting_features: DataFrame | None = None,
) -> DataFrame:
    """Build labels and features for catalogue rows whose backfilled category is modelled.

    Duplicate and null names are kept. Missing range and sighting measures are zero-filled. Without
    ``sighting_features`` the sighting columns are omitted, so models do not train on false zeros.
    """
    enriched = enrich_catalogue(
        catalogue, join_species_features(range_features, sighting_features)
    )
    features = _with_range_sizes(_filter_and_label(enriched, MODELLED_CATEGORIES))
    if sighting_features is None:
        return features
    sighting_cols = set(sighting_features.columns) - {SPECIES_KEY}
    ordered_cols = sorted(features.columns, key=lambda name: name in sighting_cols)
    return with_sighting_sizes(select_columns(features, ordered_cols))


def labelled_species(
    catalogue: DataFrame,
    range_records: DataFrame,
    levels: Sequence[str] = TAXON_LEVELS,
    categories: Sequence[str] = MODELLED_CATEGORIES,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`feature_table` rows with only their names, label, category and ``levels``.

    Many reports need only these columns, which are much cheaper to compute than the full table:
    only the few catalogue rows with nulls are joined, and only their range records are aggregated.
    Pass ``measures`` (range totals from :func:`join_species_features`) to add the numeric features.
    """
    attributes = ["category", *(f"{level}_name" for level in levels)]
    keyed = _with_join_key(catalogue)
    id_cols = [
        *get_row_id_columns(keyed, required=False),
        "scientific_name",
        "main_common_name",
        SPECIES_KEY,
    ]
    keyed = select_columns(keyed, [*id_cols, *attributes], strict=False)
    has_nulls = reduce(or_, [col(name).isNull() for name in attributes])
    incomplete = materialize(keyed.filter(has_nulls))
    salt = find_name_salt(incomplete if measures is None else keyed)
    modes = attribute_modes(
        bloom_semi_join(range_records, incomplete, SPECIES_KEY), attributes
    )
    enriched = stack(
        [keyed.filter(~has_nulls), _join_features(incomplete, modes, salt)]
    )
    backfilled = _backfill_attributes(enriched, attributes).drop(
        *map(MODE_ATTRIBUTES.get, attributes)
    )
    species = _filter_and_label(backfilled, categories)
    if measures is None:
        return species
    features = _with_range_sizes(_join_features(species, measures, salt))
    return (
        with_sighting_sizes(features)
        if SIGHTING_SIZES[0] in measures.columns
        else features
    )


def backfill_report(catalogue: DataFrame, range_records: DataFrame) -> DataFrame:
    """Report each catalogue row's backfilled values and whether the analysis includes the row."""
    modes = attribute_modes(range_records, list(BACKFILL_COLUMNS))
    enriched = enrich_catalogue(catalogue, modes.withColumn("has_range", lit(True)))
    n_filled = sum(
        (col(source_col).isNull() & col(final_col).isNotNull()).cast("int")
        for source_col, final_col in BACKFILL_COLUMNS.items()
    )
    has_conflict = coalesce(col("category") != col("category_spatial"), lit(False))
    disposition = (
        when(is_modelled(col("category_final")), "modelled")
        .when(col("category_final") == DATA_DEFICIENT, "data_deficient")
        .otherwise("dropped")
    )
    return enriched.select(
        *get_row_id_columns(enriched),
        col("has_range").isNotNull().alias("has_range"),
        *BACKFILL_COLUMNS.values(),
        n_filled.alias("n_filled"),
        has_conflict.alias("category_conflict"),
        disposition.alias("disposition"),
    )
