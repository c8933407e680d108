"""Test the shared core utilities against pure Python reference implementations."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from taxonrisk.llm.core import arrays, linking
from taxonrisk.llm.core.anchors import compute_anchor_runs
from taxonrisk.llm.core.components import connected_components
from taxonrisk.llm.core.corpus import IsolatedTable
from taxonrisk.llm.core.expressions import (
    extract_spans,
    normalize_whitespace,
    word_count,
)
from taxonrisk.runtime import Scratch
from tests.llm.support import track_compared_pairs, least_reachable, split_words
from tests.support import make_df, to_tuples


@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window_size, slack
):
    symbols = np.frombuffer("".join(texts).encode(), np.uint8)
    runs = compute_anchor_runs(
        symbols, arrays.compute_offsets(texts), window_size, max(window_size - slack, 1)
    )
    positions, anchors = [], {}
    for text_index, start, count, anchor, n_occurrences in zip(*runs):
        windows = [
            texts[text_index][pos : pos + window_size]
            for pos in range(start, start + count)
        ]
        positions += [(text_index, pos) for pos in range(start, start + count)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert n_occurrences > 1 or len(set(windows)) == count
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window_size + 1)
    ]


@given(st.lists(st.text("aaaab\0é \n\x0b\x1c", max_size=60), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = arrays.hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_restore_overwrites_existing_columns_case_insensitively():
    isolated = IsolatedTable(
        make_df("Kept string, doc_id long, text string", [("old", 1, "x")])
    )
    restored_df = isolated.restore(isolated.rows, kept=lit(True), more=lit(2))
    assert restored_df.first().asDict() == {
        "kept": True,
        "doc_id": 1,
        "text": "x",
        "more": 2,
    }


def test_text_expressions_count_in_code_points():
    text = "".join(random.Random(1).choices("a😀é \n\t\xa0", k=3000))
    spans = [(0, 0), (0, 3000), (511, 513), (512, 1024), (2999, 3000), (3000, 3000)]
    input_df = make_df(
        "text string, spans array<struct<start: long, end: long>>", [(text, spans)]
    )
    text_col = col("text")
    actual_df = input_df.select(
        extract_spans(text_col, col("spans")),
        word_count(text_col),
        normalize_whitespace(text_col),
    )
    words = split_words(text)
    assert to_tuples(actual_df) == [
        ([text[start:end] for start, end in spans], len(words), " ".join(words))
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(150)] + [(400, i) for i in range(200, 400)]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)]
    with Scratch(spark) as scratch:
        components = dict(
            connected_components(make_df("a long, b long", edges), scratch).collect()
        )
    expected_roots = least_reachable(700, edges)
    assert set(components) == {node for edge in edges for node in edge}
    assert all(
        expected_roots[component] == expected_roots[node]
        for node, component in components.items()
    )
    assert len(set(components.values())) == len(
        {expected_roots[node] for node in components}
    )


def compute_leaders(spark, items, is_match) -> dict[int, int]:
    similarity = linking.SimilarityMeasure(
        plausible=lambda a, b: F.abs(a - b) <= 5,
        content=lambda nodes_df: nodes_df.select(
            "node", col("first.sketch").alias("content")
        ),
        confirmed=is_match,
    )
    items_df = make_df("node long, sketch long, buckets array<long>", items)
    with Scratch(spark) as scratch:
        materialized_df = scratch.store(
            items_df.withColumn("first", struct("node", "sketch"))
        )
        leaders_df = linking.assign_group_leaders(
            materialized_df, col("buckets"), similarity, scratch
        )
        return dict(leaders_df.select("node", "leader.node").collect())


def test_groups_match_all_pairs_comparison_within_buckets(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    rng = random.Random(3)
    items = [
        (i, rng.randrange(500), [rng.randrange(3), rng.randrange(3, 90)])
        for i in range(300)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(items, 2)
        if abs(a[1] - b[1]) <= 3 and set(a[2]) & set(b[2])
    ]
    leaders = compute_leaders(spark, items, lambda a, b: F.abs(a - b) <= 3)
    assert leaders == dict(enumerate(least_reachable(300, edges)))


def test_large_group_needs_about_one_comparison_per_member(spark, monkeypatch):
    pair_counts = track_compared_pairs(monkeypatch)
    leaders = compute_leaders(
        spark, [(i, 0, [1, 2, 3]) for i in range(20_000)], lambda a, b: a == b
    )
    assert set(leaders.values()) == {0} and sum(pair_counts) < 20_000


def test_connected_members_collapse_to_one_row_per_bucket_in_later_rounds(
    spark, monkeypatch
):
    original_open_buckets = linking._open_buckets
    row_counts = []

    def open_buckets_spy(materialized_df, representative):
        row_counts.append(materialized_df.count())
        return original_open_buckets(materialized_df, representative)

    monkeypatch.setattr(linking, "_open_buckets", open_buckets_spy)
    sketches = [0] * 6000 + [100] * 300 + list(range(200, 400, 10))
    items = [(i, sketch, [1, 2, 3, 4]) for i, sketch in enumerate(sketches)]
    leaders = compute_leaders(spark, items, lambda a, b: a == b)
    assert leaders == {i: sketches.index(sketch) for i, sketch in enumerate(sketches)}
    assert len(row_counts) > 1 and max(row_counts) <= 4 * 321


def test_non_hosts_are_compared_with_every_host_in_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 8)
    rng = random.Random(6)
    items = [(i, rng.randrange(300), rng.randrange(3), i % 4 == 0) for i in range(300)]
    edges = [
        (a[0], b[0])
        for a, b in combinations(items, 2)
        if abs(a[1] - b[1]) <= 6 and a[2] == b[2] and (a[3] or b[3])
    ]
    similarity = linking.SimilarityMeasure(
        plausible=lambda a, b: F.abs(a - b) <= 6,
        content=lambda nodes_df: nodes_df.selectExpr("node", "node % 4 = 0 AS content"),
        confirmed=lambda a, b: a | b,
    )
    items_df = make_df("node long, sketch long, bucket long, host boolean", items)
    with Scratch(spark) as scratch:
        materialized_df = scratch.store(items_df.withColumn("first", col("node")))
        members_df = materialized_df.select("bucket", "node", "host")
        leaders = dict(
            linking.find_group_leaders(
                members_df, materialized_df, similarity, scratch
            ).collect()
        )
    assert [leaders.get(i, i) for i in range(300)] == least_reachable(300, edges)
