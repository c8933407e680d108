"""Tests for batched listing of large directories and incremental listing of landing zones."""

import os
import tracemalloc

import pyarrow as pa
from pyarrow import fs

from taxonrisk.sources import listing, storage
from taxonrisk.sources.files import FileSource
from taxonrisk.sources.listing import LandingZone
from taxonrisk.sources.storage import ListingEntry, Storage
from tests import plain_readers as plain
from tests.support import assert_same_rows


def to_record_batches(*entries: ListingEntry) -> list[pa.RecordBatch]:
    return [pa.RecordBatch.from_pylist([entry._asdict() for entry in entries])]


def test_walk_streams_flat_directory_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ENTRIES_PER_PIECE", 100)
    for i in range(10_000):
        (tmp_path / f"{i}.dbf").touch()
    batches = Storage("file").walk(50, to_record_batches(ListingEntry(str(tmp_path))))
    first_batch = next(batches)
    tracemalloc.start()
    counts = [(len(batch), batch["examined"].true_count) for batch in batches]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sizes, examined = zip(
        (len(first_batch), first_batch["examined"].true_count), *counts
    )
    assert (max(sizes), sum(sizes), sum(examined)) == (100, 10_001, 50)
    assert peak_bytes < 10_000 * len(str(tmp_path)) / 4


def test_listing_returns_all_file_sizes_beyond_per_task_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 20)
    contents = {
        f"{i}{'/deeper' * (i % 50 == 0)}.dbf": b"x" * (i % 7) for i in range(600)
    }
    folder = plain.unpack_files(contents, tmp_path)
    os.symlink(tmp_path / "nowhere", f"{folder}/dangling.dbf")
    paths_df = FileSource(spark, folder).paths()
    assert_same_rows(
        paths_df, [(path, len(content)) for path, content in contents.items()]
    )


def test_remote_listing_includes_file_sizes(tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "connect", lambda _: fs.LocalFileSystem())
    folder = plain.unpack_files(
        {"a.dbf": b"1", "b.dbf": b"", "sub/c.dbf": b"333"}, tmp_path
    )
    actual = pa.Table.from_batches(
        Storage("hdfs").walk(1, to_record_batches(ListingEntry(folder)))
    )
    expected = [
        ("", None, True),
        ("/a.dbf", 1, True),
        ("/b.dbf", 0, True),
        ("/sub", None, False),
    ]
    assert_same_rows(
        actual.drop_columns("stamp"),
        [(folder + path, *rest) for path, *rest in expected],
    )


def test_landing_zone_relists_only_changed_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "SETTLING_SECONDS", 0)
    original_in_tasks = listing._in_tasks
    listed_paths = []

    def spy_in_tasks(*args):
        entries_df = original_in_tasks(*args)
        listed_paths.extend(row.location for row in entries_df.collect())
        return entries_df

    def list_new_files(batch_id: str) -> set[str]:
        listed_paths.clear()
        landing_zone = LandingZone(spark, str(raw_dir), str(tmp_path / "state"))
        return {row.path for row in landing_zone.new_files(batch_id).collect()}

    monkeypatch.setattr(listing, "_in_tasks", spy_in_tasks)
    raw_dir = tmp_path / "raw"
    old_paths = {f"{folder}/{i}.dbf" for folder in ("old", "_y/open") for i in range(5)}
    plain.unpack_files(dict.fromkeys(old_paths, b"x"), raw_dir)
    assert list_new_files("1") == old_paths
    assert list_new_files("2") == set() and not listed_paths

    old_stat = os.stat(raw_dir / "_y/open")
    new_paths = {"_y/open/late.dbf", "_y/open/a/b/.c.dbf"}
    plain.unpack_files(dict.fromkeys(new_paths, b""), raw_dir)
    os.utime(raw_dir / "_y/open", ns=(old_stat.st_atime_ns, old_stat.st_mtime_ns))
    assert list_new_files("3") == new_paths and all(
        "/_y/open" in path for path in listed_paths
    )
    assert (list_new_files("1"), list_new_files("3"), list_new_files("4")) == (
        old_paths,
        new_paths,
        set(),
    )


def test_recently_modified_directory_is_always_relisted(tmp_path):
    client = Storage("file", settling_seconds=3600)
    folder = plain.unpack_files({"a.dbf": b""}, tmp_path)
    known_dirs = to_record_batches(
        ListingEntry(folder, examined=True),
        ListingEntry(f"{folder}/gone", stamp=1, examined=True),
    )
    assert_same_rows(
        pa.Table.from_batches(client.relist(known_dirs)),
        [ListingEntry(f"{folder}/a.dbf")],
    )
