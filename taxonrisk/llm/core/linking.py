"""Cluster similar items that share hash buckets, without enumerating all pairs in a bucket.

The resulting groups are identical to those from comparing every pair in every bucket. Most of those
comparisons are redundant, because a pair that is already connected cannot change the result:

1. Compare each bucket member with one pivot, then remove the pivot from the bucket. For a group of
   near-duplicates, this takes a few comparisons per item and connects nearly all of them.
2. Contract each bucket to cells, one per connected group, and drop it once only one cell remains.
   While many untested pairs remain, compare a representative of each cell with a new pivot, as
   long as each round halves the number of untested pairs.
3. Expand only the unresolved buckets back to their members. Items in buckets with many unresolved
   members are reassigned to finer buckets, if the similarity measure supports it. Items outside
   the largest group in a bucket are screened against the other groups in that bucket. Large
   buckets are split into tiles to spread the work across tasks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from taxonrisk.llm.core.components import (
    contract_links,
    connected_components,
    map_nodes_to_groups,
)
from taxonrisk.operators.joins import find_salt, lookup_join, bloom_semi_join
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import Scratch

# Pivot rounds stop at this many untested pairs per bucket member. Affects cost, not results.
PAIRS_PER_MEMBER = 8

# A pair that shares several buckets larger than this is emitted as a candidate by only one of them.
SMALL_BUCKET_SIZE = 16

TILE_MEMBERS = 512
_TILE_KEYS = ["bucket", "part", "strays_tile", "size_tile"]

# Each cell stores one randomly sampled member for each possible comparison round.
_REPRESENTATIVE_COLUMNS = ["node", *(f"node_{i}" for i in range(1, 5))]


@dataclass(frozen=True)
class SimilarityMeasure:
    """Callbacks that determine whether two items in the same bucket match.

    ``plausible`` is a cheap prefilter on two sketches. For the pairs that pass, ``content`` maps a
    materialised table of their items to ``node`` and ``content``, and ``confirmed`` verifies the
    match by comparing two contents.

    ``refine`` reassigns a materialised table of items to finer buckets, returning ``bucket``,
    ``node``, ``group``, ``extent`` and ``reach``. Any two matching items must share a bucket in
    which each item's ``extent`` is at most the other's ``reach``.
    """

    plausible: Callable[[Column, Column], Column]
    content: Callable[[DataFrame], DataFrame]
    confirmed: Callable[[Column, Column], Column]
    refine: Callable[[DataFrame], DataFrame] | None = None


def assign_group_leaders(
    items: DataFrame,
    bucket_keys: Column,
    similarity: SimilarityMeasure,
    scratch: Scratch,
) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` value in each item's group.

    ``items`` is a materialised table with a unique ``node``, a ``sketch`` and a ``first`` of any
    sortable type. ``bucket_keys`` evaluates to the array of an item's bucket keys.
    """
    members = items.select(
        "node", explode(bucket_keys).alias("bucket"), lit(True).alias("host")
    )
    leaders = find_group_leaders(
        drop_singleton_buckets(members, scratch), items, similarity, scratch
    )
    return items.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def drop_singleton_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialise the ``members`` of buckets with multiple members and at least one ``host``."""
    buckets = members.groupBy("bucket").agg(
        ((F.count("*") > 1) & bool_or("host")).alias("busy")
    )
    shared_buckets = scratch.store(buckets.filter("busy").select("bucket"))
    return scratch.store(
        bloom_semi_join(members, shared_buckets, "bucket").join(
            shared_buckets, "bucket", "left_semi"
        )
    )


def deduplicate_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialise the ``members`` of one bucket per distinct set of ``(node, host)`` values.

    Near-duplicates share many buckets, and each duplicate bucket would only generate the same
    candidate pairs again. Sets are identified by their size and a 128-bit digest.
    """
    digest_halves = (
        bit_xor(xxhash64(lit(i), "node", "host")).alias(f"half_{i}") for i in range(2)
    )
    fingerprints = members.groupBy("bucket").agg(
        F.count("*").alias("size"), *digest_halves
    )
    unique_buckets = fingerprints.groupBy("size", "half_0", "half_1").agg(
        F.min("bucket").alias("bucket")
    )
    bucket_keys = scratch.store(unique_buckets.select("bucket"))
    return scratch.store(members.join(bucket_keys, "bucket", "left_semi"))


def find_group_leaders(
    members: DataFrame,
    items: DataFrame,
    similarity: SimilarityMeasure,
    scratch: Scratch,
) -> DataFrame:
    """Return ``node`` and ``leader`` for the ``items`` that match at least one other item.

    ``members`` is a materialised table, unique on ``bucket`` and ``node``. Matching items must
    share a bucket in which at least one of them is a ``host``; other pairs need not be compared.
    """
    groups = _LinkSearch(members, items, similarity, scratch).run()
    matched_items = items.select("node", "first").join(groups, "node")
    leaders = matched_items.groupBy("group").agg(F.min("first").alias("leader"))
    return lookup_join(
        groups, leaders, "group", salt=find_salt(groups, "group", ["node"])
    ).drop("group")


class _LinkSearch:
    """The three-step search described in the module docstring.

    ``groups`` holds the ``node`` and ``group`` of every item matched so far.
    """

    def __init__(
        self,
        members: DataFrame,
        items: DataFrame,
        similarity: SimilarityMeasure,
        scratch: Scratch,
    ):
        self.members, self.items = members, items
        self.similarity = similarity
        self.scratch = scratch
        self.sketches = items.select("node", "sketch")
        self.salt = find_salt(members, "bucket", by=["node"])
        self.groups = members.selectExpr("node", "node AS group").limit(0)

    def run(self) -> DataFrame:
        untested = self._test_against_pivots()
        cells = untested.selectExpr(
            *("bucket", "node AS group", "1 AS n", "int(host) AS n_hosts"),
            *(
                f"node AS {representative}"
                for representative in _REPRESENTATIVE_COLUMNS
            ),
        )
        prev_n_pairs = math.inf
        for iteration in count():
            cells = self.scratch.store(_contract_cells(cells, self.groups))
            representative = _REPRESENTATIVE_COLUMNS[
                iteration % len(_REPRESENTATIVE_COLUMNS)
            ]
            buckets = self.scratch.store(_open_buckets(cells, representative))
            n_members, n_pairs = buckets.selectExpr(
                "sum(size)", "sum(double(hosts) * strays)"
            ).first()
            if not n_members:
                return self.groups
            exceeds_pair_limit = n_pairs > PAIRS_PER_MEMBER * n_members
            if (
                not exceeds_pair_limit
                or 2 * n_pairs > prev_n_pairs
                or iteration == len(_REPRESENTATIVE_COLUMNS)
            ):
                break
            cells = self._in_buckets(cells, buckets)
            prev_n_pairs = n_pairs
            non_pivot_cells = cells.filter("group != pivot_group")
            self._test(self._screened(non_pivot_cells.select(representative, "pivot")))
        self._test_strays(self._in_buckets(untested, buckets), exceeds_pair_limit)
        return self.groups

    def _in_buckets(self, df: DataFrame, buckets: DataFrame) -> DataFrame:
        """Join ``df`` to ``buckets``, salting hot buckets, and materialise the result."""
        n_salts = self.salt.ways_of(xxhash64("bucket")) if self.salt else lit(1)
        salted = df.withColumn("share", pmod(xxhash64("node"), n_salts).cast("int"))
        replicated = buckets.withColumn("share", explode(sequence(lit(0), n_salts - 1)))
        return self.scratch.store(
            salted.join(replicated, ["bucket", "share"]).drop("share")
        )

    def _with_groups(self, df: DataFrame) -> DataFrame:
        singletons = df.withColumn("group", col("node"))
        return self.scratch.store(map_nodes_to_groups(singletons, "group", self.groups))

    def _screened(self, pairs: DataFrame) -> DataFrame:
        with_sketches = _join_pair_values(
            pairs.toDF("a", "b").distinct(), self.sketches
        )
        return with_sketches.filter(self.similarity.plausible(col("of_a"), col("of_b")))

    def _test(self, candidates: DataFrame) -> None:
        pairs = self.scratch.store(candidates.select("a", "b"))
        if not pairs.isEmpty():
            edges = _confirmed(pairs, self.items, self.similarity, self.scratch)
            self.groups = _merge_groups(self.groups, edges, self.scratch)

    def _test_against_pivots(self) -> DataFrame:
        """Compare members with their bucket's pivot host, and return those with untested pairs."""
        pivots = self.members.groupBy("bucket").agg(
            min_by("node", when(col("host"), xxhash64("node"))).alias("pivot"),
            ((F.count("*") > 2) & (count_if("host") > 1)).alias("has_more"),
        )
        non_pivots = self._in_buckets(self.members, pivots).filter("node != pivot")
        self._test(self._screened(non_pivots.select("node", "pivot")))
        return non_pivots.filter("has_more").select("bucket", "node", "host")

    def _test_strays(self, members: DataFrame, exceeds_pair_limit: bool) -> None:
        join_inputs = []
        if exceeds_pair_limit and self.similarity.refine:
            members_to_refine = members.filter(col("strays") > PAIRS_PER_MEMBER)
            items_to_refine = self._with_groups(
                _filter_items_by_node(members_to_refine, self.items)
            )
            join_inputs.append(
                _split_buckets_by_extent(
                    self.similarity.refine(items_to_refine), self.scratch
                )
            )
            remaining_buckets = (
                members.join(items_to_refine, "node", "left_anti")
                .select("bucket")
                .distinct()
            )
            members = members.join(remaining_buckets, "bucket", "left_semi")
        join_inputs.append(_split_buckets_by_role(self._with_groups(members)))
        probes, targets = map(stack, zip(*join_inputs))
        self._test(
            _generate_cross_group_pairs(
                probes, targets, self.sketches, self.similarity.plausible
            )
        )


def _filter_items_by_node(df: DataFrame, items: DataFrame) -> DataFrame:
    return items.select("node", "first").join(
        df.select("node").distinct(), "node", "left_semi"
    )


def _sample_representative(value_column: str, delegate: str) -> Column:
    """Return ``value_column`` from the row with the smallest hash of the ``delegate`` column.

    All buckets use the same hash so that they generate the same candidate pairs.
    """
    return min_by(
        value_column, xxhash64(delegate, lit(_REPRESENTATIVE_COLUMNS.index(delegate)))
    )


def _contract_cells(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate to one cell per bucket and group, with ``n``, ``n_hosts`` and representatives."""
    return (
        map_nodes_to_groups(cells, "group", groups)
        .groupBy("bucket", "group")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "n_hosts")),
            *(
                _sample_representative(column, column).alias(column)
                for column in _REPRESENTATIVE_COLUMNS
            ),
        )
    )


def _open_buckets(cells: DataFrame, delegate: str) -> DataFrame:
    """Return statistics and a pivot for each bucket that still contains multiple groups.

    ``strays`` is the number of members outside the bucket's largest group, ``main``.
    """
    buckets = cells.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.sum("n_hosts").alias("hosts"),
        (F.sum("n") - F.max("n")).alias("strays"),
        max_by("group", "n").alias("main"),
        _sample_representative(delegate, delegate).alias("pivot"),
        _sample_representative("group", delegate).alias("pivot_group"),
    )
    return buckets.filter("strays > 0")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Look up both nodes of each pair in a two-column table, adding ``of_a`` and ``of_b``."""
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def _split_buckets_by_role(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each bucket into two parts, and return the probes and targets to compare in each.

    Probes are members outside the main group. Part 0 compares all probes with all hosts, and part 1
    compares the probes that are hosts with the main group's non-hosts.
    """
    is_probe = col("group") != col("main")
    is_host = col("host")
    part_columns = {
        "size": expr("IF(part = 0, hosts, size - strays)"),
        "strays": expr("IF(part = 0, strays, least(strays, hosts))"),
        "meeting": when(col("size") > SMALL_BUCKET_SIZE, xxhash64("bucket", "part")),
    }
    parts = sequence(lit(0), (is_host & (col("hosts") < col("size"))).cast("int"))
    probes = members.filter(is_probe).withColumn("part", explode(parts))
    targets = members.filter(is_host | ~is_probe).withColumn(
        "part", (~is_host).cast("int")
    )
    return probes.withColumns(part_columns), targets.withColumns(part_columns)


def _split_buckets_by_extent(
    refined: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split each bucket by ``extent``, and return the probes and targets to compare in each part.

    A part's probes are the bucket members outside the main group whose ``reach`` is at least that
    extent. Its targets are its own members.
    """
    refined = scratch.store(
        refined.withColumnRenamed("extent", "part").withColumn("host", lit(True))
    )
    cells = refined.groupBy("bucket", "group").count().groupBy("bucket")
    bucket_stats = cells.agg(
        max_by("group", "count").alias("main"), F.count("*").alias("n_groups")
    )
    members = scratch.store(
        lookup_join(refined, bucket_stats.filter("n_groups > 1"), "bucket", "inner")
    )
    probes = members.filter("group != main").drop("part")
    part_sizes = members.groupBy("bucket", "part").agg(F.count("*").alias("size"))
    probe_counts = probes.groupBy("bucket", "reach").count().join(part_sizes, "bucket")
    counts_by_part = probe_counts.filter("part <= reach").groupBy(
        "bucket", "part", "size"
    )
    parts = scratch.store(counts_by_part.agg(F.sum("count").alias("strays")))
    part_probes = probes.join(parts, "bucket").filter("part <= reach")
    return part_probes, members.join(parts, ["bucket", "part"])


def _generate_cross_group_pairs(
    strays: DataFrame, targets: DataFrame, sketches: DataFrame, plausible: Callable
) -> DataFrame:
    """Generate the distinct candidate pairs that pass the ``plausible`` prefilter.

    Each probe in ``strays`` is paired with ``targets`` from other groups in the same bucket part.
    """

    def tile_count(size_column: str) -> Column:
        return ceil(col(size_column) / TILE_MEMBERS)

    def build_join_side(df: DataFrame, side: str, own: str, other: str) -> DataFrame:
        part_hashes = collect_list("meeting").over(Window.partitionBy("node"))
        return df.join(sketches, "node").select(
            "bucket",
            "part",
            pmod(xxhash64("node"), tile_count(own)).alias(f"{own}_tile"),
            explode(sequence(lit(0), tile_count(other) - 1)).alias(f"{other}_tile"),
            col("node").alias(side),
            col("sketch").alias(f"of_{side}"),
            col("group").alias(f"group_{side}"),
            expr("host AND group != main").alias(f"two_sided_{side}"),
            col("meeting").alias(f"meeting_{side}"),
            when(isnotnull("meeting"), part_hashes).alias(f"meetings_{side}"),
        )

    probes = build_join_side(strays, "a", own="strays", other="size")
    joined = probes.join(
        build_join_side(targets, "b", own="size", other="strays"), _TILE_KEYS
    )
    cross_group_pairs = joined.filter(
        "IF(two_sided_a AND two_sided_b, group_a < group_b, group_a != group_b)"
    )
    is_first_shared_part = expr(
        "meeting_a <=> array_min(array_intersect(meetings_a, meetings_b))"
    )
    candidates = cross_group_pairs.filter(
        when(plausible(col("of_a"), col("of_b")), is_first_shared_part)
    )
    return candidates.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _confirmed(
    pairs: DataFrame, items: DataFrame, similarity: SimilarityMeasure, scratch: Scratch
) -> DataFrame:
    nodes = stack(pairs.select(col(side).alias("node")) for side in "ab")
    candidate_items = scratch.store(_filter_items_by_node(nodes, items))
    contents = scratch.store(
        similarity.content(candidate_items).select("node", "content")
    )
    matches = _join_pair_values(pairs, contents).filter(
        similarity.confirmed(col("of_a"), col("of_b"))
    )
    return matches.select("a", "b")


def _merge_groups(groups: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Update ``groups`` with new ``edges``. Only the group-level graph is contracted."""
    components = connected_components(contract_links(edges, groups), scratch)
    new_nodes = components.join(groups, "node", "left_anti")
    return scratch.store(
        map_nodes_to_groups(groups, "group", components).unionByName(new_nodes)
    )
