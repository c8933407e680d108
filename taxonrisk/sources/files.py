"""Read raw files as binary DataFrames, from either a folder tree or a table of packed files."""

import posixpath
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    when,
)

from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.runtime import StoragePath, get_parallelism
from taxonrisk.sources.listing import (
    select_files_under,
    list_recursive,
    resolve_storage,
)
from taxonrisk.sources.storage import Storage

# Larger files are read in splits of a quarter of this size, which decode faster than bigger splits.
LARGE_FILE_BYTES = 16 << 20

RECORDS_PER_BLOCK = 1024

# Text up to this size is treated as a single block.
_SMALL_TEXT_BYTES = 1 << 18

# Matches the success markers and checksum files that Hadoop writes alongside data files.
_MARKER_FILE_PATTERN = r"(?:^|/)(?:_SUCCESS|\.[^/]*\.crc)$"


def is_marker_file(path: Column) -> Column:
    return path.rlike(_MARKER_FILE_PATTERN)


def _is_data_file(suffix: str) -> Column:
    return col("path").endswith(suffix) & ~is_marker_file(col("path"))


class FileSet(ABC):
    """A set of files, each with its own header. Markers such as ``_SUCCESS`` are listed but not read."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the ``path`` and ``size`` of every file."""

    @abstractmethod
    def only(self, selected_paths: DataFrame) -> "FileSet":
        """Filter to the files whose ``path`` is in the materialized table ``selected_paths``."""

    @abstractmethod
    def whole(self, suffix: str) -> DataFrame:
        """Return ``path``, ``size`` and ``content`` for files with ``suffix`` that fit in one row."""

    def large(self, suffix: str) -> "FileList | None":
        """Return the files with ``suffix`` that must be read in splits, or None if there are none."""
        return None

    def balance(self, blocks: DataFrame) -> DataFrame:
        """Rebalance blocks from whole files across partitions if a single file could cause skew."""
        return blocks


class FileTable(FileSet):
    """A file set backed by a table with one row per file: its ``path`` and binary ``content``."""

    def __init__(self, table: DataFrame):
        self._table = table.selectExpr(
            "path", "bigint(length(content)) AS size", "content"
        )

    def paths(self) -> DataFrame:
        return self._table.drop("content")

    def only(self, selected_paths: DataFrame) -> "FileTable":
        return FileTable(
            bloom_semi_join(self._table, selected_paths, "path").join(
                selected_paths, "path", "left_semi"
            )
        )

    def whole(self, suffix: str) -> DataFrame:
        return self._table.filter(_is_data_file(suffix))

    def balance(self, blocks: DataFrame) -> DataFrame:
        return blocks.hint("rebalance")


class FileList(FileSet):
    """A file set on ``storage``, backed by a listing of ``path``, ``size`` and absolute ``location``.

    Files larger than ``large_bytes`` are read in parallel splits, so content is never shuffled.
    """

    def __init__(
        self, listing: DataFrame, storage: Storage, large_bytes: int = LARGE_FILE_BYTES
    ):
        self.listing = listing
        self.span_bytes = large_bytes // 4
        self._storage = storage
        self._large_bytes = large_bytes

    def relisted(self, listing: DataFrame) -> "FileList":
        """Return a new file list for ``listing`` on the same storage."""
        return FileList(listing, self._storage, self._large_bytes)

    def paths(self) -> DataFrame:
        return self.listing.select("path", "size")

    def only(self, selected_paths: DataFrame) -> "FileList":
        return self.relisted(self.listing.join(selected_paths, "path", "left_semi"))

    def ending(self, suffix: str) -> DataFrame:
        """Filter the listing to data files with ``suffix``."""
        return self.listing.filter(_is_data_file(suffix))

    def whole(self, suffix: str) -> DataFrame:
        small_files = self.ending(suffix).filter(col("size") <= self._large_bytes)
        return self.read_heads(small_files, self._large_bytes).drop("location")

    def large(self, suffix: str) -> "FileList | None":
        large_files = self.ending(suffix).filter(col("size") > self._large_bytes)
        return None if large_files.isEmpty() else self.relisted(large_files)

    def read_heads(self, files: DataFrame, max_bytes: int) -> DataFrame:
        """Add a ``content`` column with the first ``max_bytes`` bytes of each file in ``files``."""
        bounds = {"start": lit(0).cast("long"), "end": least("size", lit(max_bytes))}
        return self.read_spans(files.withColumns(bounds)).drop(*bounds)

    def read_spans(self, splits: DataFrame, whole_lines: bool = False) -> DataFrame:
        """Add a ``content`` column with the byte range ``[start, end)`` of the file at ``location``.

        With ``whole_lines``, each split contains the lines that begin within it, and ``start`` is
        aligned to the first such line. Each task holds only a few splits in memory at a time.
        """
        empty_splits = splits.withColumn("content", lit(None).cast("binary"))
        repartitioned = empty_splits.repartition(get_parallelism(splits.sparkSession))
        return repartitioned.mapInArrow(
            partial(self._storage.read, whole_lines), empty_splits.schema
        )


class FileSource(FileList):
    """All files under a folder, or a single file, with relative paths. Listing runs on executors."""

    def __init__(
        self, spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
    ):
        storage, root = resolve_storage(spark, folder)
        base_path = (
            root if StoragePath(spark, folder).is_folder() else posixpath.dirname(root)
        )
        super().__init__(
            select_files_under(base_path, list_recursive(spark, storage, root)),
            storage,
            large_bytes,
        )


def split_into_blocks(text: Column, block_pattern: Column) -> Column:
    """Split ``text`` into an array of record-aligned blocks, each small enough to decode at once."""
    blocks = regexp_extract_all(text, block_pattern, 0)
    return when(octet_length(text) <= _SMALL_TEXT_BYTES, array(text)).otherwise(blocks)


def compute_file_splits(
    files: DataFrame, start: Column, end: Column, split_size: Column
) -> DataFrame:
    """Return a row per ``split_size`` bytes of each file's ``[start, end)`` range; none if it is empty."""
    offsets = when(
        end > start, sequence(start.cast("long"), end - 1, split_size.cast("long"))
    )
    splits = files.withColumn("start", explode(offsets))
    return splits.withColumn("end", least(col("start") + split_size, end))
