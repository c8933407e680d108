"""Read and write named tables: ``<name>.parquet`` between jobs, ``<name>.csv`` for external tools.

Writers overwrite only the named table and leave the rest of the folder unchanged.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taxonrisk.functions.text import null_if_missing
from taxonrisk.operators.schema import column
from taxonrisk.runtime import StoragePath, run_concurrently

log = logging.getLogger(__name__)

# Standard CSV with doubled quotes. Spark's defaults would trim text, escape with backslashes and
# rewrite the line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows in each part file.
_CSV_ROWS_PER_PART = 500_000


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def csv_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def input_exists(spark: SparkSession, path: str) -> bool:
    """Check whether an optional input exists and log a warning if not. Other errors propagate."""
    exists = StoragePath(spark, path).exists()
    if not exists:
        log.warning("%s does not exist; going on without it", path)
    return exists


def read_optional_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read a table, or return None if it does not exist. An unreadable table still raises an error."""
    return (
        read_table(spark, folder, name)
        if input_exists(spark, table_path(folder, name))
        else None
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    required: Iterable[str] = (),
    optional: Iterable[str] = (),
) -> dict[str, DataFrame | None]:
    """Read several tables by name, running file listing and schema inference concurrently."""
    readers = dict.fromkeys(required, read_table) | dict.fromkeys(
        optional, read_optional_table
    )
    return run_concurrently(
        spark,
        {name: partial(read, spark, folder, name) for name, read in readers.items()},
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table with ``rows`` and return a DataFrame that reads the written data."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``rows`` as UTF-8 CSV part files, each with a header, and return the output path."""
    path = csv_path(folder, name)
    writer = rows.write.mode("overwrite").option(
        "maxRecordsPerFile", _CSV_ROWS_PER_PART
    )
    writer.options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output as string columns, converting missing-value markers to null."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    return df.select(
        *[null_if_missing(column(name)).alias(name) for name in df.columns]
    )
