"""Readers for raw input files: catalogue CSV, range DBF and CSV, and tab-separated sighting exports."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    explode_outer,
    lit,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
)

from taxonrisk.domain import SPECIES_KEY, InputError
from taxonrisk.functions.text import name_key
from taxonrisk.operators.features import REQUIRED_CATALOGUE_COLUMNS
from taxonrisk.operators.ranges import RANGE_SYNONYMS, parse_range_records
from taxonrisk.operators.schema import column, stack
from taxonrisk.operators.sightings import SIGHTING_ROLES, has_coordinates
from taxonrisk.runtime import StoragePath, create_small_df
from taxonrisk.sources import dbf
from taxonrisk.sources.delimited import describe_delimited, read_delimited, read_headers
from taxonrisk.sources.files import FileSource, FileSet, FileTable, is_marker_file
from taxonrisk.sources.headers import has_columns, resolve_header_positions
from taxonrisk.sources.tables import read_tables, table_path

log = logging.getLogger(__name__)

# Standard catalogue columns. Always included in the output, as null if no file provides them.
CATALOGUE_COLUMNS = (
    "scientific_name",
    "main_common_name",
    "category",
    "class_name",
    "order_name",
    "family_name",
    "genus_name",
    "population",
    "notes",
)

PACKED_TABLES = ("catalogue_files", "range_files", "occurrence_files")

_CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class DeliveryLayout:
    """Wildcard patterns that classify files by their path relative to the data folder.

    ``*`` matches any characters, including slashes. DBF files that match no pattern are treated as
    range files regardless of their location.
    """

    catalogue: str = "catalogue/*"
    ranges: str = "ranges/*"
    sightings: str = "sightings/*"

    def role(self, path: Column) -> Column:
        def matches(pattern: str) -> Column:
            return path.rlike(
                rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
            )

        return (
            when(is_marker_file(path), "other")
            .when(matches(self.catalogue), "catalogue")
            .when(matches(self.sightings), "sightings")
            .when(matches(self.ranges) | path.endswith(dbf.SUFFIX), "range")
            .otherwise("other")
        )


@dataclass(frozen=True)
class Delivery:
    """Raw input files grouped by role. Only the catalogue is required."""

    catalogue: FileSet
    ranges: FileSet | None = None
    sightings: FileSet | None = None
    others: FileSet | None = None


def open_delivery(
    spark: SparkSession, data_folder: str, layout: DeliveryLayout = DeliveryLayout()
) -> Delivery:
    """Classify all files under ``data_folder`` according to ``layout``.

    Also accepts a folder whose files are stored as path and content rows in ``PACKED_TABLES``.
    """
    if StoragePath(spark, table_path(data_folder, PACKED_TABLES[0])).exists():
        tables = read_tables(spark, data_folder, PACKED_TABLES[:1], PACKED_TABLES[1:])
        return Delivery(
            *(None if table is None else FileTable(table) for table in tables.values())
        )

    files_by_role = {}
    if StoragePath(spark, data_folder).exists():
        files = FileSource(spark, data_folder)
        role = layout.role(col("path"))
        for (role_name,) in files.listing.select(role).distinct().collect():
            files_by_role[role_name] = files.relisted(
                files.listing.filter(role == role_name)
            )
    if "catalogue" not in files_by_role:
        raise InputError(
            f"{data_folder} holds no catalogue: no file is like {layout.catalogue}"
        )
    for role_name in sorted({"range", "sightings"} - set(files_by_role)):
        log.warning(
            "%s holds no %s files; going on without them", data_folder, role_name
        )
    return Delivery(
        *map(files_by_role.get, ("catalogue", "range", "sightings", "other"))
    )


def _read_catalogue_headers(files: FileSet, max_columns: int) -> list[str]:
    """Validate that each catalogue file has the required columns and return all column names."""
    header = coalesce("header", array())
    missing_columns = array_except(lit(list(REQUIRED_CATALOGUE_COLUMNS)), header)
    error = when(
        size(missing_columns) > 0, struct("path", missing_columns.alias("lacking"))
    )
    column_rows = (
        read_headers(files, ",")
        .select(explode_outer("header").alias("name"), error.alias("fault"))
        .groupBy("name")
        .agg(F.min("fault").alias("fault"))
        .orderBy("name")
        .take(max_columns + 1)
    )
    if not column_rows:
        raise InputError("there are no catalogue files")
    if errors := [row.fault for row in column_rows if row.fault]:
        path, missing_columns = min(errors)
        raise InputError(
            f"catalogue file {path} lacks required columns: {', '.join(missing_columns)}"
        )
    if len(column_rows) > max_columns:
        raise InputError(f"the catalogue files name over {max_columns} columns")
    return [row.name for row in column_rows]


def read_catalogue_files(files: FileSet, max_columns: int = 2000) -> DataFrame:
    """Read all catalogue records and add the join key. ``path`` and ``row_no`` give a stable order.

    Extra columns pass through in alphabetical order. Empty or reserved column names are prefixed
    with ``catalogue_``. Raises ``InputError`` if there are more than ``max_columns`` distinct
    column names across all files, which suggests that header rows are missing.
    """
    reserved = ("", "path", "row_no", "positions", SPECIES_KEY)
    columns = {
        f"catalogue_{header}" if header in reserved else header: [header]
        for header in (*CATALOGUE_COLUMNS, *_read_catalogue_headers(files, max_columns))
    }
    records = read_delimited(files, ",", columns).drop("positions")
    fields = [column(name) for name in records.columns]
    return records.select(
        *fields[:3], name_key(col("scientific_name")).alias(SPECIES_KEY), *fields[3:]
    )


def _source_file_name() -> Column:
    return substring_index("path", "/", -1).alias("source_file")


def read_range_files(files: FileSet) -> DataFrame:
    """Read and parse every DBF and CSV file that :func:`audit_range_files` reports as loaded."""
    required = ["scientific_name"]
    columns = ["path", _source_file_name(), *RANGE_SYNONYMS]
    dbf_records = dbf.read_dbf(files, RANGE_SYNONYMS, required)
    csv_records = read_delimited(files, ",", RANGE_SYNONYMS, _CSV_SUFFIX, required)
    return parse_range_records(
        dbf_records.select(columns).union(csv_records.select(columns))
    )


def _describe_range_files(files: FileSet) -> DataFrame:
    file_metadata = dbf.describe_dbf(files).union(
        describe_delimited(files, ",", _CSV_SUFFIX)
    )
    has_species_column = arrays_overlap(
        "header", lit(list(RANGE_SYNONYMS["scientific_name"]))
    )
    return file_metadata.withColumn("named", has_species_column)


def audit_range_files(files: FileSet) -> DataFrame:
    """Return each file's ``status`` (ignored, unreadable, keyless, empty or loaded) and loaded row count."""
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(~col("named"), "keyless")
        .when(col("n_records") == 0, "empty")
        .otherwise("loaded")
    )
    n_loaded = when(status == "loaded", col("n_records")).otherwise(0)
    audited_files = _describe_range_files(files).select(
        "path", _source_file_name(), status.alias("status"), n_loaded.alias("n_records")
    )
    path = col("path")
    ignored_files = files.paths().filter(
        ~path.endswith(dbf.SUFFIX) & ~path.endswith(_CSV_SUFFIX)
    )
    return audited_files.union(
        ignored_files.select("path", _source_file_name(), lit("ignored"), lit(0))
    )


def find_skipped_range_files(files: FileSet) -> DataFrame:
    """Return ``path`` and ``reason`` for DBF and CSV files that are unreadable or lack a species column."""
    reason = coalesce("problem", when(~col("named"), "no species name column"))
    return _describe_range_files(files).select("path", reason.alias("reason")).dropna()


def map_sighting_headers(files: FileSet) -> DataFrame:
    """Map each role to its source column in each export and derive the export's ``handling``."""
    positions = resolve_header_positions(col("header"), SIGHTING_ROLES)
    role_columns = [
        try_element_at("header", positions[i]).alias(f"{role}_column")
        for i, role in enumerate(SIGHTING_ROLES)
    ]
    missing_coordinates = (
        col("latitude_column").isNull() | col("longitude_column").isNull()
    )
    handling = (
        when(col("species_column").isNull(), "skipped")
        .when(missing_coordinates, "counts_only")
        .otherwise("located")
    )
    return (
        read_headers(files, "\t")
        .select("path", *role_columns)
        .withColumn("handling", handling)
    )


def find_skipped_sighting_files(files: FileSet) -> DataFrame:
    """Return ``path`` and ``reason`` for exports that lack a species column."""
    has_species_column = arrays_overlap("header", lit(list(SIGHTING_ROLES["species"])))
    skipped = read_headers(files, "\t").filter(~has_species_column.eqNullSafe(True))
    return skipped.select("path", lit("no species name column").alias("reason"))


def read_sighting_files(files: FileSet) -> DataFrame:
    """Read valid sightings with a species name from all exports, regardless of file extension.

    Exports with both coordinate columns are filtered to records where both values parse. Other
    exports skip that filter, and their records have null coordinates and country.
    """
    records = read_delimited(files, "\t", SIGHTING_ROLES, required=["species"])
    has_coordinate_columns = has_columns(SIGHTING_ROLES, ["latitude", "longitude"])
    is_valid = ~has_coordinate_columns | has_coordinates(
        col("latitude"), col("longitude")
    )
    return records.filter(col("species").isNotNull() & is_valid).select(
        "path",
        name_key(col("species")).alias(SPECIES_KEY),
        when(has_coordinate_columns, col("latitude").try_cast("double")).alias(
            "latitude"
        ),
        when(has_coordinate_columns, col("longitude").try_cast("double")).alias(
            "longitude"
        ),
        when(has_coordinate_columns, col("country")).alias("country"),
    )


def skipped_files(
    spark: SparkSession, ranges: FileSet | None, sightings: FileSet | None
) -> DataFrame:
    """Return ``path`` and ``reason`` for every range and sighting file that a build cannot use."""
    skipped = [create_small_df(spark, [], "path string, reason string")]
    if ranges:
        skipped.append(find_skipped_range_files(ranges))
    if sightings:
        skipped.append(find_skipped_sighting_files(sightings))
    return stack(skipped)
