"""Append-only Parquet tables with one partition per batch.

Each batch is written to a staging directory that Spark ignores, then renamed into place. The
partition doubles as a commit marker: readers never see a partial batch, and replays are idempotent.
As with Spark checkpoints, this requires atomic renames and a single writer at a time. Any tool can
read the result as a regular partitioned table.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from taxonrisk.domain import InputError
from taxonrisk.runtime import StoragePath

# The partition column. Its values sort in commit order.
BATCH_COLUMN = "stored_batch"


class BatchTable:
    """A batch-partitioned table in ``table_dir``. If ``key`` is given, rows are upserted by key."""

    def __init__(self, spark: SparkSession, table_dir: str, key: Sequence[str] = ()):
        self._spark = spark
        self._folder = table_dir
        self._key = list(key)
        names = (
            name
            for name in StoragePath(spark, table_dir).children()
            if name.startswith(BATCH_COLUMN)
        )
        self._partitions = {name.partition("~")[2]: name for name in names}

    def exists(self) -> bool:
        return bool(self._partitions)

    def has(self, batch_id: str) -> bool:
        return quote(batch_id, safe="") in self._partitions

    def add(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the stored batch."""
        if not self.has(batch_id):
            escaped_id = quote(batch_id, safe="")
            staging_dir = f"{self._folder}/_{uuid.uuid4().hex}"
            partition = f"{BATCH_COLUMN}={len(self._partitions):010d}~{escaped_id}"
            df.write.parquet(staging_dir)
            StoragePath(self._spark, staging_dir).rename(f"{self._folder}/{partition}")
            self._partitions[escaped_id] = partition
        return self.batch(batch_id)

    def batch(self, batch_id: str) -> DataFrame:
        partition = self._partitions[quote(batch_id, safe="")]
        return self._spark.read.parquet(f"{self._folder}/{partition}")

    def history(self) -> DataFrame:
        """Return the rows of all batches, including superseded rows, with ``BATCH_COLUMN``."""
        if not self.exists():
            raise InputError(f"{self._folder} holds no table yet")
        return self._spark.read.parquet(self._folder)

    def current(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key from :meth:`history` or a subset of its keys.

        If the table has no key, all rows are returned.
        """
        if not self._key:
            return history.drop(BATCH_COLUMN)
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc(BATCH_COLUMN))
        )
        return (
            history.withColumn(BATCH_COLUMN, recency_rank)
            .filter(col(BATCH_COLUMN) == 1)
            .drop(BATCH_COLUMN)
        )

    def read(self) -> DataFrame:
        return self.current(self.history())
