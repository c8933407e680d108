"""Incrementally merge sighting deliveries into a feature table without rereading earlier ones.

Each stored row holds the aggregation state for its species: sighting count, bounding box and
countries. A delivery is merged into that state, and the updated rows are appended as a new batch.
"""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.domain import SPECIES_KEY, InputError, get_row_id_columns
from taxonrisk.operators.features import (
    feature_table,
    find_name_salt,
    with_sighting_sizes,
)
from taxonrisk.operators.joins import lookup_join, bloom_semi_join
from taxonrisk.operators.ranges import range_rollup
from taxonrisk.operators.schema import select_columns
from taxonrisk.operators.sightings import (
    COUNTRIES_COL,
    merge_running_rollups,
    running_sighting_rollup,
)
from taxonrisk.plans.feature_build import Sources
from taxonrisk.runtime import Scratch
from taxonrisk.sources.batches import BatchTable


class IncrementalFeatureTable:
    """A feature table in ``folder`` that supports incremental merges of new sightings.

    ``id_columns`` lists the columns that uniquely identify a catalogue row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_columns: tuple[str, ...] = ("row_id",),
    ):
        self._identity = list(id_columns)
        self._table = BatchTable(spark, f"{folder}/features", id_columns)

    def build(self, sources: Sources) -> None:
        """Run the initial load. Allowed once per folder; a new catalogue needs a new folder."""
        if self._table.exists():
            raise InputError("the feature table has been built already")
        if (
            sources.sightings is None
            or get_row_id_columns(sources.catalogue) != self._identity
        ):
            raise InputError(
                f"the first build needs sightings and rows keyed by {self._identity}"
            )
        rollups = range_rollup(sources.range_records), running_sighting_rollup(
            sources.sightings
        )
        self._table.add(feature_table(sources.catalogue, *rollups), "build")

    def add_sightings(self, valid_sightings: DataFrame, delivery_id: str) -> None:
        """Merge a delivery of valid sightings, updating the rows of the affected species.

        Other rows are neither shuffled nor rewritten. The merge is idempotent per ``delivery_id``
        and atomic: an interrupted merge leaves the table unchanged.
        """
        batch_id = f"delivery-{delivery_id}"
        if self._table.has(batch_id):
            return
        history = self._table.history()
        with Scratch(valid_sightings.sparkSession) as scratch:
            incoming = scratch.store(running_sighting_rollup(valid_sightings))
            candidates = scratch.store(
                self._table.current(bloom_semi_join(history, incoming, SPECIES_KEY))
            )
            existing = (
                candidates.select(incoming.columns)
                .distinct()
                .join(incoming, SPECIES_KEY, "left_semi")
            )
            merged = merge_running_rollups(existing, incoming)
            base_rows = candidates.drop(*merged.drop(SPECIES_KEY).columns)
            updated = lookup_join(
                base_rows, merged, SPECIES_KEY, "inner", find_name_salt(candidates)
            )
            self._table.add(
                select_columns(with_sighting_sizes(updated), candidates.columns),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._table.read().drop(COUNTRIES_COL)
