"""Distributed listing of a folder tree, either in full or incrementally as files arrive.

A listing has one row per file or folder. Tasks emit entries in batches as they read them and defer
anything over their quota to the next round of tasks. This prevents a single task from scanning an
entire wide tree or very large folder.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, substr

from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import (
    StoragePath,
    materialize,
    get_parallelism,
    create_small_df,
    get_storage_settings,
)
from taxonrisk.sources.batches import BatchTable
from taxonrisk.sources.storage import Storage

# Maximum entries a task scans under one folder before deferring the rest to other tasks.
ENTRIES_PER_TASK = 10_000

# Minimum age before a folder's change time is trusted, to allow for coarse clocks and clock skew.
SETTLING_SECONDS = 60

# `size` is set only for files; `stamp` only for folders unchanged for SETTLING_SECONDS.
_ENTRY_SCHEMA = "location string, size long, stamp long, examined boolean"


def resolve_storage(spark: SparkSession, path: str) -> tuple[Storage, str]:
    """Resolve an existing ``path`` through any mounts to its underlying storage and location."""
    scheme, authority, location = StoragePath(spark, path).resolved()
    settings = {} if scheme == "file" else get_storage_settings(spark)
    return Storage(scheme, authority, settings, SETTLING_SECONDS), location


def list_recursive(spark: SparkSession, storage: Storage, top: str) -> DataFrame:
    """List the file or folder at ``top`` and all of its descendants."""
    return _expand_listing(
        storage, create_small_df(spark, [(top, None, None, False)], _ENTRY_SCHEMA)
    )


def select_files_under(folder: str, listing: DataFrame) -> DataFrame:
    """Return ``path`` (relative to ``folder``), ``size`` and ``location`` for each listed file."""
    path = substr("location", lit(len(folder.rstrip("/")) + 2)).alias("path")
    return listing.filter("size IS NOT NULL").select(path, "size", "location")


def _expand_listing(storage: Storage, entries: DataFrame) -> DataFrame:
    listings = [entries]
    while n_pending := (pending := listings[-1].filter("NOT examined")).count():
        listings.append(
            _in_tasks(partial(storage.walk, ENTRIES_PER_TASK), pending, n_pending)
        )
    return stack(listings).filter("examined")


def _in_tasks(step: Callable, entries: DataFrame, count: int) -> DataFrame:
    repartitioned = entries.repartition(
        min(count, get_parallelism(entries.sparkSession))
    )
    return materialize(repartitioned.mapInArrow(step, _ENTRY_SCHEMA))


class LandingZone:
    """Incremental file discovery for a landing ``folder``, with seen entries persisted in ``state``.

    Only folders that changed since the last listing are relisted, and only their new entries are
    scanned. Object stores have no folder timestamps, so all of their folders are relisted.
    """

    def __init__(self, spark: SparkSession, folder: str, state: str):
        self.storage, self._top = resolve_storage(spark, folder)
        self._spark = spark
        self._seen = BatchTable(spark, state, ["location"])

    def new_files(self, batch_id: str) -> DataFrame:
        """Return :func:`select_files_under` for unseen files. A replayed batch gets its original files."""
        if self._seen.has(batch_id):
            return select_files_under(self._top, self._seen.batch(batch_id))
        changes = self._changes()
        return select_files_under(
            self._top,
            changes if changes.isEmpty() else self._seen.add(changes, batch_id),
        )

    def _changes(self) -> DataFrame:
        if not self._seen.exists():
            return list_recursive(self._spark, self.storage, self._top)
        history = self._seen.history()
        folders = self._seen.current(history.filter("size IS NULL"))
        listing = _in_tasks(self.storage.relist, folders, get_parallelism(self._spark))
        is_changed_folder = col("examined") & isnull("size")
        seen_entries = bloom_semi_join(history, listing, "location")
        new_entries = materialize(
            listing.filter(~is_changed_folder).join(
                seen_entries, "location", "left_anti"
            )
        )
        return stack(
            [
                listing.filter(is_changed_folder),
                _expand_listing(self.storage, new_entries),
            ]
        )
