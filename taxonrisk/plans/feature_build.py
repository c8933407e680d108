"""Build and write the feature table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from taxonrisk.domain import MODELLED_CATEGORIES
from taxonrisk.operators.features import (
    feature_table,
    labelled_species,
    join_species_features,
)
from taxonrisk.operators.ranges import (
    empty_range_records,
    range_rollup,
    range_totals,
    union_range_sources,
)
from taxonrisk.operators.sightings import (
    resolve_sighting_roles,
    sighting_rollup,
    extract_valid_sightings,
)
from taxonrisk.runtime import run_concurrently
from taxonrisk.sources.tables import read_tables, write_table

log = logging.getLogger(__name__)

CATALOGUE_TABLE = "species_catalogue"
RANGE_TABLES = ("range_records", "basin_ranges")
SIGHTING_TABLE = "occurrences"
FEATURE_TABLE = "feature_table"


def _load_range_records(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    existing = {name: table for name, table in tables.items() if table is not None}
    return (
        union_range_sources(existing) if existing else warn_and_get_empty_ranges(spark)
    )


def read_range_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read, parse and union the range tables, skipping any that are missing."""
    return _load_range_records(spark, read_tables(spark, folder, optional=RANGE_TABLES))


def warn_and_get_empty_ranges(spark: SparkSession) -> DataFrame:
    """Log a missing-source warning and return an empty DataFrame with the range record schema."""
    log.warning("no range source was found; all range features will be 0")
    return empty_range_records(spark)


@dataclass(frozen=True)
class Sources:
    """Feature build inputs: a catalogue, parsed range records and, optionally, valid sightings."""

    catalogue: DataFrame
    range_records: DataFrame
    sightings: DataFrame | None = None

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        folder: str,
        range_tables: Sequence[str] = RANGE_TABLES,
        sighting_table: str | None = SIGHTING_TABLE,
    ) -> "Sources":
        """Read the source Parquet tables, reporting any missing range or sighting tables."""
        optional = [*range_tables, sighting_table] if sighting_table else range_tables
        tables = read_tables(spark, folder, [CATALOGUE_TABLE], optional)
        occurrences = tables.get(sighting_table)
        if occurrences is not None and "species" not in resolve_sighting_roles(
            occurrences
        ):
            log.warning("%s has no species column; going on without it", sighting_table)
            occurrences = None
        return cls(
            tables[CATALOGUE_TABLE],
            _load_range_records(spark, {name: tables[name] for name in range_tables}),
            None if occurrences is None else extract_valid_sightings(occurrences),
        )

    def _sighting_features(self) -> DataFrame | None:
        return None if self.sightings is None else sighting_rollup(self.sightings)

    def features(self) -> DataFrame:
        """Build the full feature table, scanning each source once."""
        rollup = range_rollup(self.range_records)
        return feature_table(self.catalogue, rollup, self._sighting_features())

    def labelled(
        self,
        levels: Sequence[str] = (),
        categories: Sequence[str] = MODELLED_CATEGORIES,
    ) -> DataFrame:
        """Return the catalogue rows in ``categories`` with their label and taxonomy ``levels``."""
        return labelled_species(self.catalogue, self.range_records, levels, categories)

    def measured(
        self,
        levels: Sequence[str] = (),
        categories: Sequence[str] = MODELLED_CATEGORIES,
    ) -> DataFrame:
        """Return the :meth:`labelled` rows joined with all numeric features."""
        numeric_features = join_species_features(
            range_totals(self.range_records), self._sighting_features()
        )
        return labelled_species(
            self.catalogue, self.range_records, levels, categories, numeric_features
        )


def store_feature_table(
    features: DataFrame, catalogue: DataFrame, output_folder: str
) -> DataFrame:
    """Write ``features`` and log how many rows of the materialized ``catalogue`` were retained."""
    write = partial(write_table, features, output_folder, FEATURE_TABLE)
    actions = {"write": write, "count": catalogue.count}
    written, input_count = run_concurrently(features.sparkSession, actions).values()
    count_col = "gbif_occurrence_count"
    has_sightings = col(count_col) > 0 if count_col in written.columns else lit(False)
    output_counts = written.agg(count("*"), count_if(has_sightings)).first()
    log.info(
        "read %d catalogue rows and kept %d, %d of them with sightings",
        input_count,
        *output_counts
    )
    return written


def build_feature_table(sources: Sources, output_folder: str) -> DataFrame:
    """Build the feature table from ``sources`` and write it to ``output_folder``."""
    return store_feature_table(sources.features(), sources.catalogue, output_folder)
