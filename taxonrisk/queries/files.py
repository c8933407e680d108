"""Queries over the raw files in ``catalogue_files``, ``range_files`` and ``occurrence_files``."""

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.domain import SPECIES_KEY, THREATENED_STATUS
from taxonrisk.operators.schema import select_columns
from taxonrisk.operators.sightings import sighting_rollup
from taxonrisk.plans import ingest
from taxonrisk.plans.batch_analysis import run_batch_analysis
from taxonrisk.plans.release import publish_release
from taxonrisk.plans.review import review_delivery
from taxonrisk.queries.features import (
    RANGE_FEATURES,
    SIGHTING_FEATURES,
    materialize_feature_table,
)
from taxonrisk.runtime import create_scratch_dir
from taxonrisk.sources import deliveries
from taxonrisk.sources.dbf import scan_dbf
from taxonrisk.sources.files import FileTable
from taxonrisk.sources.tables import read_table


def _read_file_table(spark: SparkSession, folder: str, table_name: str) -> FileTable:
    return FileTable(read_table(spark, folder, table_name))


def catalogue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read all catalogue files, regardless of column order, and add the join key."""
    return deliveries.read_catalogue_files(
        _read_file_table(spark, folder, "catalogue_files")
    )


def dbf_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fields of non-deleted dBase records, to inspect files with an unknown schema."""
    return scan_dbf(_read_file_table(spark, folder, "range_files"))


def range_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all loadable DBF and CSV range files into a common schema."""
    files = _read_file_table(spark, folder, "range_files")
    return ingest.ingest_range_files(files, create_scratch_dir(spark))


def range_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load status, failure reason and record count of each range file."""
    return deliveries.audit_range_files(_read_file_table(spark, folder, "range_files"))


def occurrence_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the species, coordinate and country columns of each sighting file."""
    return deliveries.map_sighting_headers(
        _read_file_table(spark, folder, "occurrence_files")
    )


def occurrence_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid records of all sighting files into a common schema."""
    files = _read_file_table(spark, folder, "occurrence_files")
    return ingest.ingest_sighting_files(files, create_scratch_dir(spark))


def occurrence_files_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sighting features per species directly from the raw files."""
    files = _read_file_table(spark, folder, "occurrence_files")
    return sighting_rollup(deliveries.read_sighting_files(files))


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the range and sighting files that a build would skip, with the reason for each."""
    delivery = deliveries.open_delivery(spark, folder)
    return deliveries.skipped_files(spark, delivery.ranges, delivery.sightings)


def feature_table_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from a delivery of raw files."""
    features = ingest.build_from_files(spark, folder, create_scratch_dir(spark))
    id_columns = ["path", "row_no", "scientific_name", SPECIES_KEY, "main_common_name"]
    return select_columns(
        features, [*id_columns, *RANGE_FEATURES, *SIGHTING_FEATURES], strict=False
    )


def dataset_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the raw delivery per species against the feature table built from the Parquet tables."""
    baseline_features = materialize_feature_table(spark, folder)
    return review_delivery(spark, baseline_features, folder, create_scratch_dir(spark))


def batch_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch analysis on a delivery and return each result's size and threatened share."""
    return run_batch_analysis(spark, folder, create_scratch_dir(spark))


def dashboard_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a full release and return its summary metrics.

    Uses a minimum group size of 20 and reports range sizes for threatened species.
    """
    output_dir = create_scratch_dir(spark)
    return publish_release(
        spark, folder, output_dir, min_group_size=20, statuses=[THREATENED_STATUS]
    )
