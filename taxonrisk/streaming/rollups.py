"""Streaming aggregations that incrementally update each species' sighting and range features.

Running totals are held in Spark's aggregation state, one row per species. Each micro-batch is
pre-aggregated within its tasks, and reads and writes state only for the species it contains.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxonrisk.domain import SPECIES_KEY
from taxonrisk.operators.ranges import empty_range_records, running_range_rollup
from taxonrisk.operators.sightings import (
    COUNTRIES_COL,
    running_sighting_rollup,
    extract_valid_sightings,
)
from taxonrisk.sources.batches import BATCH_COLUMN, BatchTable
from taxonrisk.sources.deliveries import read_range_files, find_skipped_range_files
from taxonrisk.sources.files import FileList, FileTable
from taxonrisk.sources.listing import LandingZone
from taxonrisk.streaming.feeds import Feed, parquet_feed

log = logging.getLogger(__name__)


def sighting_features_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of :func:`start_sighting_rollup` in ``folder``."""
    return BatchTable(spark, f"{folder}/results", [SPECIES_KEY])


def start_sighting_rollup(
    occurrences: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the sighting features of every species in each micro-batch."""
    aggregates = running_sighting_rollup(
        extract_valid_sightings(occurrences.rows)
    ).drop(COUNTRIES_COL)
    table = sighting_features_table(aggregates.sparkSession, folder)
    return occurrences.start_upserting(aggregates, table, folder, interval)


def range_features_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of :func:`start_range_rollup` in ``folder``."""
    return BatchTable(spark, f"{folder}/results", [SPECIES_KEY])


def skipped_files(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of files (``path`` and ``reason``) skipped by :func:`start_range_intake`."""
    return BatchTable(spark, f"{folder}/skipped_files")


def start_range_intake(
    files: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append range file records to the ``records`` table in ``folder``, exactly once.

    ``files`` is a feed of packed files or a ``range_file_feed``. Invalid files are logged and skipped.
    """
    spark = files.rows.sparkSession
    records_table = BatchTable(spark, f"{folder}/records")
    skipped_table = skipped_files(spark, folder)
    is_raw = "content" not in files.rows.columns
    landing_zone = (
        LandingZone(spark, files.landing, f"{folder}/seen_files") if is_raw else None
    )

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        if is_raw:
            new_files = FileList(landing_zone.new_files(batch_id), landing_zone.storage)
            if records_table.exists() and new_files.listing.isEmpty():
                return
        else:
            new_files = FileTable(batch_df)
        if n_skipped := skipped_table.add(
            find_skipped_range_files(new_files), batch_id
        ).count():
            log.warning(
                "skipped %d files of %s; see %s/skipped_files",
                n_skipped,
                batch_id,
                folder,
            )
        records_table.add(read_range_files(new_files), batch_id)

    return files.start_updating(files.rows, ingest_batch, f"{folder}/intake", interval)


def start_range_rollup(
    spark: SparkSession, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the range features of every species with records ingested by :func:`start_range_intake`.

    With an ``interval``, both queries run concurrently. Without one, run this after ingestion ends.
    """
    schema = empty_range_records(spark).schema.toDDL()
    records_feed = Feed(
        parquet_feed(spark, f"{folder}/records/{BATCH_COLUMN}=*", schema).rows
    )
    aggregates = running_range_rollup(records_feed.rows)
    return records_feed.start_upserting(
        aggregates, range_features_table(spark, folder), folder, interval
    )
