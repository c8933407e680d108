"""Tests for the review tables against pure-Python references. All species names are synthetic."""

import random
from pathlib import Path

import pytest

from taxonrisk.cli import main
from taxonrisk.domain import SPECIES_KEY, MODELLED_CATEGORIES
from taxonrisk.operators.changes import dataset_changes
from taxonrisk.queries import features_sql, files
from taxonrisk.runtime import Scratch
from taxonrisk.sources.tables import read_table
from tests.support import assert_same_rows, make_df, run_sql

FACTS_SCHEMA = f"""
    {SPECIES_KEY} string, category_final string, threatened int, class_final string, range_area double,
    order_final string, family_final string, genus_final string
"""


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def misspell(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(name))
        name = name[:pos] + rng.choice(["", *"aéx😀"]) + name[pos + rng.randrange(2) :]
    return name


def test_reconcile_overwrites_previous_corrections(
    spark, sample_folder, empty_folder, tmp_path
):
    main(["reconcile", sample_folder, str(tmp_path)])
    assert (
        read_table(spark, str(tmp_path), "name_corrections")
        .where("distance = 1")
        .count()
        > 0
    )
    main(["reconcile", empty_folder, str(tmp_path)])
    assert read_table(spark, str(tmp_path), "name_corrections").isEmpty()


def test_dataset_changes_match_hand_computed_results():
    old = [(5, 2, "up", "CR", 1, "Aves", 9.0), (6, 1, "up", "NT", 0, "Aves", 1.0)]
    old += [
        (0, 3, "", "EN", 1, None, 0.0),
        (0, 4, "gone", "LC", 0),
        (0, 5, None, "LC", 0),
    ]
    new = [
        ("a", 1, "up", "LC", 0),
        ("B", 10, "up", "LC", 0),
        ("B", 9, "up", "VU", 1, None, 2.0),
    ]
    new += [
        ("a", 2, "", "VU", 1, None, 0.0),
        ("a", 3, "new", "CR", 1),
        ("a", 4, None, "LC", 0),
    ]
    changes_df = dataset_changes(
        make_df(f"gbif_occurrence_count long, row_id long, {FACTS_SCHEMA}", old),
        make_df(f"path string, row_no long, {FACTS_SCHEMA}", new),
    )
    assert_same_rows(
        changes_df,
        [
            ("up", "uplisted", 2, 3, "NT", "VU", True, True, 1.0, 2.0, 6, None),
            ("", "downlisted", 1, 1, "EN", "VU", False, False, 0.0, 0.0, 0, None),
            ("gone", "removed", 1, 0, "LC", None, None, None, None, None, 0, None),
            ("new", "added", 0, 1, None, "CR", None, None, None, None, None, None),
        ],
    )


def test_dataset_changes_query_compares_old_and_new_feature_tables(
    spark, sample_folder
):
    old = (
        run_sql(features_sql.FEATURE_TABLE, sample_folder)
        .to_pandas()
        .sort_values("row_id")
    )
    new = (
        files.feature_table_from_files(spark, sample_folder)
        .sort("path", "row_no")
        .toPandas()
    )
    snapshots = [dict(list(table.groupby(SPECIES_KEY))) for table in (old, new)]
    changes = files.dataset_changes(spark, sample_folder).collect()
    assert sorted(row[SPECIES_KEY] for row in changes) == sorted(
        {*snapshots[0], *snapshots[1]}
    )
    for row in changes:
        groups = [snapshot.get(row[SPECIES_KEY], old[:0]) for snapshot in snapshots]
        assert [row.n_rows_old, row.n_rows_new] == list(map(len, groups))
        first_values = [
            next(iter(group[column]), None)
            for column in ("category_final", "range_area", "gbif_occurrence_count")
            for group in groups
        ]
        assert_same_rows([row[4:6] + row[8:]], [first_values])
        if all(first_values[:2]):
            old_rank, new_rank = map(MODELLED_CATEGORIES.index, first_values[:2])
            direction = "uplisted" if new_rank > old_rank else "downlisted"
            assert row.change == (
                "same_category" if new_rank == old_rank else direction
            )


def test_changes_command_does_not_modify_feature_table(spark, sample_folder, tmp_path):
    def read_table_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes()
            for path in (tmp_path / "feature_table.parquet").iterdir()
        }

    main(["build", sample_folder, str(tmp_path)])
    original_files = read_table_files()
    main(["changes", f"{tmp_path}/feature_table.parquet", sample_folder, str(tmp_path)])
    assert read_table_files() == original_files
    assert (
        read_table(spark, str(tmp_path), "dataset_changes")
        .where("change = 'removed'")
        .count()
    )
    assert read_table(spark, str(tmp_path), "skipped_in_delivery").count()
