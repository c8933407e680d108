"""Test that each streaming query matches its batch job after a mid-batch failure and restart."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from taxonrisk.queries import features
from taxonrisk.sources.tables import read_table
from taxonrisk.streaming import feeds, monitors, rollups
from tests import plain_readers as plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    fail_before_commit,
)


class LandingSimulator:
    """Write a table to a landing directory in three chunks, starting with the last chunk."""

    def __init__(self, spark, tmp_path, tables: str, name: str, schema: str):
        self._table = pq.read_table(f"{tables}/{name}.parquet")
        self._folder = tmp_path / "landing"
        self._folder.mkdir()
        self.stream = feeds.parquet_feed(
            spark, str(self._folder), schema, files_per_batch=1
        )

    def deliver(self, part: int) -> None:
        size = len(self._table) // 3 + 1
        pq.write_table(
            self._table.slice((2 - part) * size, size), self._folder / f"{part}.parquet"
        )


def force_batch_replay(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to force a replay, simulating a crash after the write."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint/commits" / name).unlink()


def run_with_restarts(deliver, start_query, tmp_path: Path) -> str:
    """Simulate one failure after a sink commit and one before, and return the output directory."""
    output_dir = tmp_path / "out"
    deliver(0)
    start_query(str(output_dir)).awaitTermination()
    force_batch_replay(output_dir, 0)
    deliver(1)
    with fail_before_commit("results"), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        start_query(str(output_dir)).awaitTermination()
    deliver(2)
    start_query(str(output_dir)).awaitTermination()
    return str(output_dir)


def test_sighting_rollup(spark, awkward_folder, tmp_path):
    landing = LandingSimulator(
        spark, tmp_path, awkward_folder, "occurrences", feeds.SIGHTINGS_SCHEMA
    )
    start_query = partial(rollups.start_sighting_rollup, landing.stream)
    output_dir = run_with_restarts(landing.deliver, start_query, tmp_path)
    actual = rollups.sighting_features_table(spark, output_dir).read()
    assert_same_rows(actual, features.occurrence_rollup(spark, awkward_folder))


def test_small_batch_updates_only_affected_state_rows(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for step in (1, 5000):
        batch_df = spark.range(0, 50_000, step).selectExpr("string(id) AS species")
        batch_df.write.mode("append").parquet(landing_dir)
        stream_df = feeds.parquet_feed(spark, landing_dir, "species string")
        query = rollups.start_sighting_rollup(stream_df, output_dir)
        query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (query.lastProgress.numInputRows, state.numRowsUpdated) == (10, 10)
    table = rollups.sighting_features_table(spark, output_dir)
    assert_same_rows(
        table.read().filter("gbif_occurrence_count = 2"), table.batch("batch-1")
    )
    assert table.read().count() == state.numRowsTotal == 50_000


def test_reports_hidden_files_ignored_by_spark(spark, tmp_path, caplog):
    hidden = ["ok/_c.parquet", "_2024/b.parquet", ".d.parquet"]
    for path in [
        "ok/a.parquet",
        "_y=1/e.parquet",
        "ok/_SUCCESS",
        "_temporary/f.parquet",
        *hidden,
    ]:
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("species string", [("aus",)]), tmp_path / "landing" / path
        )
    stream_df = feeds.parquet_feed(spark, f"{tmp_path}/landing", "species string")
    rollups.start_sighting_rollup(stream_df, str(tmp_path)).awaitTermination()
    assert rollups.sighting_features_table(spark, str(tmp_path)).read().first()[:2] == (
        "aus",
        2,
    )
    assert_same_rows(
        feeds.unread_files_table(spark, str(tmp_path)).read().select("path"),
        zip(hidden),
    )
    assert "3 files stay unread" in caplog.text


def test_range_rollup_ingests_raw_files_regardless_of_age(
    spark, sample_folder, tmp_path
):
    files = plain.read_packed_files(sample_folder, "range_files")
    files["_x/_b.dbf"] = plain.build_dbf_bytes(
        [("sci_name", "C", 8)], [(" ", "Hiddenus")]
    )
    files["void.dbf"] = b""
    raw_dir = tmp_path / "raw"

    def deliver(part: int) -> None:
        batch_files = dict(list(files.items())[part::3])
        plain.unpack_files(batch_files, raw_dir)
        for path in batch_files:
            os.utime(raw_dir / path, (0, (3 - part) * 400_000_000))

    def start_query(output_dir: str):
        start_ingestion = partial(
            rollups.start_range_intake,
            feeds.range_file_feed(spark, str(raw_dir)),
            output_dir,
        )
        if not os.path.exists(output_dir):
            with fail_before_commit("records"), pytest.raises(StreamingQueryException):
                start_ingestion().awaitTermination()
        start_ingestion().awaitTermination()
        return rollups.start_range_rollup(spark, output_dir)

    output_dir = run_with_restarts(deliver, start_query, tmp_path)
    expected = [(name, *values) for name, values in plain.range_rollup(files).items()]
    assert_same_rows(rollups.range_features_table(spark, output_dir).read(), expected)
    skip_reasons = dict(rollups.skipped_files(spark, output_dir).read().collect())
    assert {"cut short", "no species name column"} <= set(skip_reasons.values())
    assert skip_reasons["void.dbf"] == "shorter than a dBase header"


def test_sighting_is_counted_under_first_failed_check():
    rows = [
        (1, None, "1", None),
        (2, None, "1", "1"),
        (3, "Bus", "1", "1"),
        (4, " AUS", "1", "1"),
    ]
    species_keys = make_df("scientific_name_clean string", [("aus",), (None,)])
    coverage = monitors.coverage_by_month(
        make_df(feeds.SIGHTINGS_SCHEMA, rows), species_keys
    )
    assert_same_rows(coverage, [("unknown", 4, 1, 1, 1, 1)])


def test_prediction_agreement_ignores_session_time_zone(
    spark, awkward_folder, tmp_path, configure
):
    expected = monitors.agreement_by_day(
        read_table(spark, awkward_folder, "score_log")
    ).collect()
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    landing = LandingSimulator(
        spark, tmp_path, awkward_folder, "score_log", feeds.SCORES_SCHEMA
    )
    start_query = partial(monitors.start_prediction_agreement, landing.stream)
    output_dir = run_with_restarts(landing.deliver, start_query, tmp_path)
    assert_same_rows(
        monitors.prediction_agreement_table(spark, output_dir).read(), expected
    )
