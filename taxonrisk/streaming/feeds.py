"""Streaming sources over landing folders, with explicit schemas and helpers for starting queries."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taxonrisk.runtime import StoragePath, temporary_scratch
from taxonrisk.sources.batches import BatchTable
from taxonrisk.sources.files import FileSource, is_marker_file

log = logging.getLogger(__name__)

SIGHTINGS_SCHEMA = """
    occurrence_id long, species string, decimallatitude string, decimallongitude string,
    countrycode string, eventdate date
"""
SCORES_SCHEMA = """
    score_id long, model string, recorded_category string, probability double,
    scored_at timestamp_ntz
"""
SCENARIOS_SCHEMA = """
    scenario_id long, class_final string, order_final string, family_final string,
    log_range_area double, log_range_length double, log_num_spatial_records double, yrcompiled int,
    has_marine int, has_terrestrial int, has_freshwater int,
    occurrence_count long, country_count long, geo_spread double
"""
PACKED_FILES_SCHEMA = "path string, content binary"

# Spark skips files and folders whose names start with a dot, or with an underscore unless they name
# a partition. Writers rely on this to hide their temporary files and metadata.
_HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*+(?:/|$))"
_WRITER_METADATA_PATTERN = (
    r"(?:^|/)(?:_temporary|_spark_metadata|(?:_common)?_metadata)(?:/|$)"
)


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame (``rows``) from any source, with its ``landing`` folder if it has one.

    A job on this feed checkpoints to its ``folder`` and triggers every ``interval``, such as
    ``"5 minutes"``. Without an interval, it processes all available data and stops.
    """

    rows: DataFrame
    landing: str | None = None

    def report_unread_files(self, folder: str) -> None:
        """Record landed files that the stream cannot read in :func:`unread_files_table`."""

    def start(
        self, writer: DataStreamWriter, folder: str, interval: str | None
    ) -> StreamingQuery:
        self.report_unread_files(folder)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def start_updating(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        folder: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Call ``batch_handler`` on each micro-batch with a batch ID that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with temporary_scratch(stream.sparkSession):
                batch_handler(batch_df, f"batch-{batch_number}")
            if interval:
                self.report_unread_files(folder)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(writer, folder, interval)

    def start_upserting(
        self,
        aggregates: DataFrame,
        table: BatchTable,
        folder: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

        def upsert(batch_df: DataFrame, batch_id: str) -> None:
            if table.has(batch_id):
                # This replayed batch is already written, but must still run for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.add(batch_df, batch_id)

        return self.start_updating(aggregates, upsert, folder, interval)


class _ParquetFeed(Feed):
    def report_unread_files(self, folder: str) -> None:
        spark = self.rows.sparkSession
        path = col("path")
        if not StoragePath(spark, self.landing).exists():
            return
        with temporary_scratch(spark):
            is_hidden = (
                path.rlike(_HIDDEN_PATH_PATTERN)
                & ~path.rlike(_WRITER_METADATA_PATTERN)
                & ~is_marker_file(path)
            )
            unread_files = FileSource(spark, self.landing).paths().filter(is_hidden)
            if not (n_unread := unread_files.count()):
                return
            log.warning(
                "%d files stay unread until renamed; see %s/unread_files",
                n_unread,
                folder,
            )
            table = unread_files_table(spark, folder)
            if table.exists():
                unread_files = unread_files.join(table.read(), "path", "left_anti")
            if not unread_files.isEmpty():
                table.add(unread_files, uuid.uuid4().hex)


def unread_files_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of hidden files (``path`` and ``size``) detected by the job in ``folder``."""
    return BatchTable(spark, f"{folder}/unread_files")


def parquet_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> Feed:
    """Stream the Parquet files that arrive under ``folder``, using one of the schemas above.

    Spark skips names that start with a dot or an underscore. A job logs these files and records
    them in its :func:`unread_files_table`, at startup and after each batch that it writes itself.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _ParquetFeed(reader.parquet(folder), folder)


def range_file_feed(spark: SparkSession, folder: str) -> Feed:
    """Create a feed that emits one row per micro-batch so a job can poll ``folder`` for new raw files.

    Spark's file stream would skip empty files and names that start with a dot or an underscore, so
    the job lists the folder itself. Files must be fully written by the time they become visible.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return Feed(rate_reader.load(), folder)
