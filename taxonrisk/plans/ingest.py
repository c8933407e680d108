"""Ingest raw files into tables and record the load status of every file.

Each source type is parsed once and materialized. Only range files that produced no records are
read again, to determine why.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from taxonrisk.domain import SPECIES_KEY
from taxonrisk.operators import sightings
from taxonrisk.operators.features import feature_table
from taxonrisk.operators.joins import lookup_join
from taxonrisk.operators.ranges import range_rollup
from taxonrisk.operators.schema import stack
from taxonrisk.plans.feature_build import store_feature_table, warn_and_get_empty_ranges
from taxonrisk.runtime import materialize, run_concurrently, temporary_scratch
from taxonrisk.sources import deliveries
from taxonrisk.sources.deliveries import Delivery, DeliveryLayout
from taxonrisk.sources.files import FileSet
from taxonrisk.sources.tables import table_path, write_table

log = logging.getLogger(__name__)

SKIPPED_FILES_TABLE = "skipped_files"
FILE_AUDIT_TABLE = "file_account"


@dataclass(frozen=True)
class _ParsedSources:
    """The materialized records of a delivery. Sightings are pre-aggregated per file."""

    catalogue: DataFrame
    ranges: DataFrame | None = None
    sightings: DataFrame | None = None


def _parse_sources(spark: SparkSession, delivery: Delivery) -> _ParsedSources:
    records = {"catalogue": deliveries.read_catalogue_files(delivery.catalogue)}
    if delivery.ranges:
        records["ranges"] = deliveries.read_range_files(delivery.ranges)
    if delivery.sightings:
        valid_sightings = deliveries.read_sighting_files(delivery.sightings)
        records["sightings"] = sightings.preaggregate_sightings(
            valid_sightings, per=["path"]
        )
    jobs = {source: partial(materialize, df) for source, df in records.items()}
    return _ParsedSources(**run_concurrently(spark, jobs))


def _find_files_without_records(files: FileSet, records: DataFrame) -> FileSet:
    """Return the ``files`` that contributed no rows to the materialized ``records``."""
    paths = files.paths().select("path")
    return files.only(
        materialize(paths.join(records.select("path").distinct(), "path", "anti"))
    )


def _report_skipped(skipped: DataFrame, output_folder: str) -> None:
    if n_skipped := write_table(skipped, output_folder, SKIPPED_FILES_TABLE).count():
        log.warning(
            "skipped %d files; see %s",
            n_skipped,
            table_path(output_folder, SKIPPED_FILES_TABLE),
        )


def ingest_range_files(files: FileSet, output_folder: str) -> DataFrame:
    """Write the records from all loadable range files, along with a table of skipped files."""
    written = write_table(deliveries.read_range_files(files), output_folder, "ranges")
    _report_skipped(
        deliveries.find_skipped_range_files(
            _find_files_without_records(files, written)
        ),
        output_folder,
    )
    return written


def ingest_sighting_files(files: FileSet, output_folder: str) -> DataFrame:
    """Write the valid sightings from all export files, along with a table of skipped files."""
    _report_skipped(deliveries.find_skipped_sighting_files(files), output_folder)
    return write_table(
        deliveries.read_sighting_files(files), output_folder, "sightings"
    )


def build_from_files(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    layout: DeliveryLayout = DeliveryLayout(),
    account: bool = False,
) -> DataFrame:
    """Build the feature table from a raw data folder and write it with a table of skipped files.

    If ``account`` is set, also write the ``file_account`` audit table with each file's status and
    row counts. Catalogue headers are validated before anything is written.
    """
    with temporary_scratch(spark):
        delivery = deliveries.open_delivery(spark, data_folder, layout)
        parsed = _parse_sources(spark, delivery)

        def report_skipped_files() -> FileSet | None:
            unloaded_files = delivery.ranges and _find_files_without_records(
                delivery.ranges, parsed.ranges
            )
            skipped = deliveries.skipped_files(
                spark, unloaded_files, delivery.sightings
            )
            _report_skipped(skipped, output_folder)
            return unloaded_files

        build = partial(
            store_feature_table,
            _build_features(parsed),
            parsed.catalogue,
            output_folder,
        )
        features, unloaded_files = run_concurrently(
            spark, {"build": build, "report": report_skipped_files}
        ).values()
        if account:
            statuses = _get_file_statuses(delivery, unloaded_files)
            write_table(
                _with_row_counts(statuses, parsed, features),
                output_folder,
                FILE_AUDIT_TABLE,
            )
    return features


def _build_features(parsed: _ParsedSources) -> DataFrame:
    spark = parsed.catalogue.sparkSession
    sighting_features = None
    if parsed.sightings is not None:
        partials = sightings.merge_sighting_partials(parsed.sightings)
        sighting_features = sightings.rollup_sighting_partials(partials)
    ranges = (
        warn_and_get_empty_ranges(spark) if parsed.ranges is None else parsed.ranges
    )
    return feature_table(parsed.catalogue, range_rollup(ranges), sighting_features)


def _get_file_statuses(
    delivery: Delivery, unloaded_range_files: FileSet | None
) -> DataFrame:
    """Return the ``path``, ``size``, ``role`` and ``status`` of every file."""

    def list_with_status(
        files: FileSet,
        role: str,
        default_status: str,
        overrides: DataFrame | None = None,
    ):
        paths = files.paths().withColumn("role", lit(role))
        if overrides is None:
            return paths.withColumn("status", lit(default_status))
        return paths.join(overrides.toDF("path", "status"), "path", "left").fillna(
            {"status": default_status}
        )

    statuses = [list_with_status(delivery.catalogue, "catalogue", "loaded")]
    if delivery.ranges:
        audit = deliveries.audit_range_files(unloaded_range_files).select(
            "path", "status"
        )
        statuses.append(list_with_status(delivery.ranges, "range", "loaded", audit))
    if delivery.sightings:
        handling = deliveries.map_sighting_headers(delivery.sightings).select(
            "path", "handling"
        )
        statuses.append(
            list_with_status(delivery.sightings, "sightings", "ignored", handling)
        )
    if delivery.others:
        statuses.append(list_with_status(delivery.others, "other", "ignored"))
    return stack(statuses)


def _with_row_counts(
    statuses: DataFrame, parsed: _ParsedSources, features: DataFrame
) -> DataFrame:
    """Add per-file ``n_rows`` and ``n_used`` (rows that produced or matched a feature row)."""
    one = lit(1).cast("long")
    counts = [
        parsed.catalogue.select("path", one.alias("n_rows")),
        features.select("path", one.alias("n_used")),
    ]
    feature_keys = features.select(SPECIES_KEY, lit(True).alias("used")).distinct()
    for records, count_col in (
        (parsed.ranges, one),
        (parsed.sightings, "gbif_occurrence_count"),
    ):
        if records is not None:
            species_counts = records.groupBy("path", SPECIES_KEY).agg(
                F.sum(count_col).alias("n_rows")
            )
            joined = lookup_join(species_counts, feature_keys, SPECIES_KEY)
            counts.append(
                joined.selectExpr("path", "n_rows", "IF(used, n_rows, 0) AS n_used")
            )
    totals = (
        stack(counts)
        .groupBy("path")
        .agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_used")))
    )
    audit = statuses.join(totals, "path", "left").fillna(0)
    return audit.selectExpr(
        "path", "size AS n_bytes", "role", "status", "n_rows", "n_used"
    )
