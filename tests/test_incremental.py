"""Tests of batch appends and upserts, and of incremental feature table updates."""

import random
from dataclasses import replace

import pytest

from taxonrisk.domain import SPECIES_KEY, InputError
from taxonrisk.operators.sightings import extract_valid_sightings
from taxonrisk.plans.feature_build import Sources
from taxonrisk.plans.incremental import IncrementalFeatureTable
from taxonrisk.sources.batches import BatchTable
from taxonrisk.sources.tables import read_table
from tests.support import assert_same_rows, make_df, fail_before_commit

PAIRS_SCHEMA = "k string, n long"


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    def open_tables():
        return BatchTable(spark, f"{tmp_path}/keyed", ["k"]), BatchTable(
            spark, f"{tmp_path}/all"
        )

    rng, all_rows = random.Random(2), []
    for step in range(5):
        rows = [(k, step) for k in rng.sample("abcd", step % 4)]
        all_rows += rows
        with fail_before_commit("all"), pytest.raises(OSError):
            open_tables()[1].add(
                make_df(PAIRS_SCHEMA, [("stopped", 9)]), f"day/{step} ~*1"
            )
        for table in open_tables():
            table.add(make_df(PAIRS_SCHEMA, rows), f"day/{step} ~*1")
            table.add(
                make_df(PAIRS_SCHEMA, [("replayed", 9)]),
                f"day/{rng.randint(0, step)} ~*1",
            )
        upsert_table, append_table = open_tables()
        assert_same_rows(upsert_table.read(), dict(all_rows).items())
        assert_same_rows(append_table.read(), all_rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/all").select("k", "n"), all_rows)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="holds no table"):
        BatchTable(spark, str(tmp_path), ["k"]).read()


@pytest.mark.usefixtures("always_salted")
def test_incremental_updates_match_full_build(spark, awkward_folder, tmp_path):
    sources = Sources.from_tables(spark, awkward_folder)
    occurrences = read_table(spark, awkward_folder, "occurrences")
    batches = [
        extract_valid_sightings(occurrences.filter(f"occurrence_id % 3 = {i}"))
        for i in range(3)
    ]

    def open_table() -> IncrementalFeatureTable:
        return IncrementalFeatureTable(spark, str(tmp_path))

    open_table().build(replace(sources, sightings=batches[0]))
    with fail_before_commit("features"), pytest.raises(OSError):
        open_table().add_sightings(batches[1], "one")
    assert_same_rows(
        open_table().read(), replace(sources, sightings=batches[0]).features()
    )

    for batch_index, delivery_id in [(1, "one"), (2, "two"), (2, "two"), (1, "one")]:
        open_table().add_sightings(batches[batch_index], delivery_id)
    assert_same_rows(open_table().read(), sources.features())
    affected_ids = (
        open_table().read().join(batches[2], SPECIES_KEY, "left_semi").select("row_id")
    )
    upserted = BatchTable(spark, f"{tmp_path}/features").batch("delivery-two")
    assert_same_rows(upserted.select("row_id"), affected_ids)
    with pytest.raises(InputError, match="built already"):
        open_table().build(sources)
