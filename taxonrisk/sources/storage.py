"""Executor-side file listing and reading, using the session's storage settings.

Spark's file sources list in a single process, skip empty files and names that start with a dot or
an underscore, and do not support byte-range reads. All raw files are therefore accessed through
this client, regardless of name or size.
"""

import os
import sys
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from io import BufferedReader
from itertools import chain, count, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3 settings to the corresponding Arrow S3FileSystem arguments.
_S3_OPTION_MAP = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

_BATCH_BYTES = 4 << 20

ENTRIES_PER_PIECE = 4096

_ENTRY_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.bool_())


class ListingEntry(NamedTuple):
    """A file with its ``size``, a folder with its change time (``stamp``), or an unscanned path."""

    location: str
    size: int | None = None
    stamp: int | None = None
    examined: bool = False


@dataclass(frozen=True)
class Storage:
    """Client for one file system, configured with the session's Hadoop ``settings``.

    A folder's ``stamp`` is None until its last change is ``settling_seconds`` old.
    """

    scheme: str
    authority: str = ""
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    settling_seconds: int = 0

    def connect(self) -> fs.FileSystem:
        """Create the Arrow file system. Schemes other than local and S3 use Hadoop via libhdfs."""
        if self.scheme == "file":
            return fs.LocalFileSystem()
        if self.scheme in ("s3", "s3a"):
            s3_options = {
                arrow_option: self.settings[prefix + hadoop_key]
                for prefix in ("fs.s3a.", f"fs.s3a.bucket.{self.authority}.")
                for hadoop_key, arrow_option in _S3_OPTION_MAP.items()
                if self.settings.get(prefix + hadoop_key)
            }
            return fs.S3FileSystem(**s3_options)
        settings = {
            **self.settings,
            "fs.defaultFS": f"{self.scheme}://{self.authority}",
        }
        return fs.HadoopFileSystem("default", 0, extra_conf=settings)

    def walk(
        self, max_entries: int, pending: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Recursively scan each ``pending`` entry.

        After ``max_entries`` entries under one root, the rest are emitted without further scanning.
        """
        filesystem = self.connect()

        def walk_subtree(root: ListingEntry) -> Iterator[ListingEntry]:
            to_visit, entry_counter = [root], count()
            while to_visit:
                entry = self._examined(filesystem, to_visit.pop().location)
                if entry is None:
                    continue
                is_folder = entry.size is None
                if is_folder and next(entry_counter) >= max_entries:
                    yield ListingEntry(entry.location)
                    continue
                yield entry
                for child in (
                    self._children(filesystem, entry.location) if is_folder else ()
                ):
                    if next(entry_counter) >= max_entries or child.examined:
                        yield child
                    else:
                        to_visit.append(child)

        return _to_record_batches(
            chain.from_iterable(map(walk_subtree, _from_record_batches(pending)))
        )

    def relist(self, folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the children and updated timestamps of any ``folders`` that may have changed."""
        filesystem = self.connect()

        def list_changes(previous: ListingEntry) -> Iterator[ListingEntry]:
            current = self._examined(filesystem, previous.location)
            if current and current.stamp != previous.stamp:
                yield current
            if current and (current.stamp is None or current.stamp != previous.stamp):
                yield from self._children(filesystem, current.location)

        return _to_record_batches(
            chain.from_iterable(map(list_changes, _from_record_batches(folders)))
        )

    def _examined(
        self, filesystem: fs.FileSystem, location: str
    ) -> ListingEntry | None:
        """Stat ``location`` and return its entry, or None if the file or folder no longer exists."""
        info = filesystem.get_file_info(location)
        if info.type != fs.FileType.Directory:
            return (
                ListingEntry(location, info.size, examined=True)
                if info.is_file
                else None
            )
        # Use ctime for local folders: copy tools can set mtime, but not ctime.
        change_time_ns = (
            os.stat(location).st_ctime_ns if self.scheme == "file" else info.mtime_ns
        )
        is_stable = (
            change_time_ns
            and change_time_ns < time.time_ns() - self.settling_seconds * 10**9
        )
        return ListingEntry(
            location, stamp=change_time_ns if is_stable else None, examined=True
        )

    def _children(
        self, filesystem: fs.FileSystem, folder: str
    ) -> Iterator[ListingEntry]:
        """Yield a folder's children. Local or mounted folders are read lazily; Arrow lists others in full."""
        if self.scheme == "file":
            with os.scandir(folder) as children:
                yield from (ListingEntry(child.path) for child in children)
        else:
            for child in filesystem.get_file_info(fs.FileSelector(folder)):
                yield ListingEntry(
                    child.path,
                    child.size if child.is_file else None,
                    None,
                    child.is_file,
                )

    def read(
        self, whole_lines: bool, spans: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Populate ``content`` with the byte range ``[start, end)`` of the file at ``location``."""
        filesystem = self.connect()
        for batch in spans:
            buffered_rows, buffered_bytes = [], 0
            for span in batch.to_pylist():
                with BufferedReader(
                    filesystem.open_input_file(span["location"])
                ) as file:
                    start, end = span["start"], span["end"]
                    if whole_lines:
                        start, end = _find_next_line_start(
                            file, start
                        ), _find_next_line_start(file, end)
                    file.seek(start)
                    buffered_rows.append(
                        span | {"start": start, "content": file.read(end - start)}
                    )
                buffered_bytes += end - start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, batch.schema)
                    buffered_rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, batch.schema)


def _from_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ListingEntry]:
    return (ListingEntry(**row) for batch in batches for row in batch.to_pylist())


def _to_record_batches(entries: Iterator[ListingEntry]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, ENTRIES_PER_PIECE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), _ENTRY_TYPES)), ListingEntry._fields
        )


def _find_next_line_start(file: BufferedReader, offset: int) -> int:
    """Return the byte offset of the first line that starts at or after ``offset``."""
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())
