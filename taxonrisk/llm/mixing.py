"""Resample sources to target weights using pivotal rounding (Deville and Tillé, 1998).

A source's target gives each of its documents a fractional number of copies, such as 1.4. Rounding
these independently would miss the target through sampling error. Instead, mass is transferred at
random between two documents until one has an integer copy count; the other carries the remainder to
the next pair. A transfer preserves the pair's total size and each document's expected copies.

Rounding runs as a tree reduction. Each node rounds all but one of at most ``fanout`` documents and
passes that one to its parent, so a source of any size is spread over many tasks and ends with a
single remainder.

Every leaf gets documents of all sizes and processes them longest first, so that its remainder is a
short one. A long document could stay fractional after any number of transfers with short ones, so
it is paired with all of them as a single pool.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from taxonrisk.llm.core.corpus import Corpus, IsolatedTable
from taxonrisk.llm.core.expressions import word_count
from taxonrisk.llm.core.joins import skew_join
from taxonrisk.operators.ordering import with_global_row_number
from taxonrisk.runtime import Scratch, materialize

# Fixed-point steps per unit of size, so that arithmetic on fractional copies is exact.
_FIXED_POINT_SCALE = 1 << 24

# A document more than this many times as long as the next one needs a pooled transfer.
_OVERSIZE_FACTOR = 2

_FRACTION_SCHEMA = (
    "row long, source_rank long, rank long, n_documents long, mass long, capacity long"
)


def with_word_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text``, or 0 if ``text`` is null."""
    table = IsolatedTable(docs, used=["text"])
    return table.restore(table.rows, size=word_count(col("text")))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_row_number(sources, [asc_nulls_last("source")], "rank")
    weight = lit([float(w) for w in cycle])[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fanout: int = 1024,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and ``copies`` to each document.

    ``docs`` has a ``doc_id``, a ``source`` and an integer ``size``. A budget of ``volume`` times the
    total size is split among sources by ``weights``. Each target is capped at ``max_copies`` times
    its source's size, and any excess is redistributed among the others by weight. Rounding is
    unbiased for each document, and a source misses its target by less than one document. The
    same rows and ``seed`` produce the same plan regardless of partitioning.

    A null source is treated as its own source. Sources without a positive weight get no copies, nor
    do documents without a positive size. Duplicate rows and rows with null IDs are separate
    documents. Other columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs, used=["doc_id", "source", "size"])
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    doc_sizes = corpus.rows.select(
        "row", source_key, size, xxhash64("doc_id", lit(seed)).alias("lot")
    )
    with Scratch(docs.sparkSession) as scratch:
        ranked = with_global_row_number(
            doc_sizes, ["origin", desc("size"), "lot", "row"], "rank"
        )
        sources = ranked.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            F.min("rank").alias("source_rank"),
            count("*").alias("n_documents"),
        )
        weighted_sources = sources.join(
            weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        targets = _with_targets(scratch.store(weighted_sources), volume, max_copies)
        allocations = scratch.store(
            _with_fractional_copies(skew_join(ranked, targets, "origin", by=["row"]))
        )
        extra_copies = _round_hierarchically(allocations, fanout, seed, scratch)
        copies = (col("whole") + coalesce("extra", lit(0))).cast("int").alias("copies")
        plan = allocations.join(extra_copies, "row", "left").select(
            "row", "source_size", "target", copies
        )
        materialized_plan = materialize(plan)
    output_cols = {name: col(name) for name in ("source_size", "target", "copies")}
    return corpus.restore(corpus.rows.join(materialized_plan, "row"), **output_cols)


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each :func:`plan_mix` row ``copies`` times, adding a zero-based ``copy`` index."""
    table = IsolatedTable(plan, used=["copies"])
    copy_idx = explode(sequence(lit(0), col("copies") - 1))
    return table.restore(table.rows.filter("copies > 0"), copy=copy_idx)


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: uncapped sources split the remaining budget by weight."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_copies
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        updated = (
            (volume * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if updated <= size_per_weight:
            return sources.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = updated


def _with_fractional_copies(docs: DataFrame) -> DataFrame:
    """Split expected copies into an integer part, ``whole``, and a fraction, ``mass / capacity``."""
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0)
    capacity = col("size") * _FIXED_POINT_SCALE
    mass = F.round((expected_copies - floor(expected_copies)) * capacity).cast("long")
    return docs.withColumns(
        {"whole": floor(expected_copies), "mass": mass, "capacity": capacity}
    )


def _round_hierarchically(
    allocations: DataFrame, fanout: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Return ``row`` and ``extra`` (0 or 1) for each document with a fractional copy count."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("capacity"))
    pending = allocations.select(StructType.fromDDL(_FRACTION_SCHEMA).names).filter(
        "mass > 0"
    )
    leaf_idx = (col("rank") - col("source_rank")) % ceil(col("n_documents") / fanout)
    max_source_docs = pending.agg(F.max("n_documents")).first()[0] or 0
    rounded_parts, subtree_size = [], 1
    while not rounded_parts or subtree_size < max_source_docs:
        nodes = pending.groupBy("source_rank", floor(leaf_idx / subtree_size))
        subtree_size *= fanout
        level_result = scratch.store(
            nodes.applyInArrow(_make_node_rounder(seed, subtree_size), _FRACTION_SCHEMA)
        )
        rounded_parts.append(level_result.filter(~is_fractional))
        pending = level_result.filter(is_fractional)
    return reduce(DataFrame.unionByName, rounded_parts).selectExpr(
        "row", "int(mass > 0) AS extra"
    )


def _make_node_rounder(seed: int, subtree_size: int):
    def round_node(allocations: pa.Table) -> pa.Table:
        allocations = allocations.sort_by("rank")
        rng = np.random.default_rng(
            [seed % (1 << 64), subtree_size, allocations["rank"][0].as_py()]
        )
        is_root = subtree_size >= allocations["n_documents"][0].as_py()
        masses = round_dependently(
            allocations["mass"].to_pylist(),
            allocations["capacity"].to_pylist(),
            rng,
            is_root,
        )
        mass_idx = allocations.schema.get_field_index("mass")
        return allocations.set_column(mass_idx, "mass", pa.array(masses, pa.int64()))

    return round_node


def round_dependently(
    masses: Sequence[int],
    capacities: Sequence[int],
    rng: np.random.Generator,
    is_root: bool = False,
) -> list[int]:
    """Transfer mass between pairs until at most one item is strictly between 0 and its capacity.

    Each item's expected mass and the total mass are preserved. At the root of the tree every item
    must be rounded, so the total changes by whatever the other items cannot supply or absorb.
    """
    masses, pivot = list(masses), 0
    for partner in range(1, len(masses)):
        if capacities[pivot] > _OVERSIZE_FACTOR * capacities[partner]:
            _transfer_mass(
                masses, capacities, pivot, range(partner, len(masses)), rng, is_root
            )
        _transfer_mass(masses, capacities, pivot, [partner], rng, must_settle=False)
        if masses[pivot] in (0, capacities[pivot]):
            pivot = partner
    _transfer_mass(masses, capacities, pivot, [], rng, is_root)
    return masses


def _transfer_mass(
    masses: list[int],
    capacities: Sequence[int],
    pivot: int,
    partners: Sequence[int],
    rng: np.random.Generator,
    must_settle: bool,
) -> None:
    """Apply one unbiased transfer in place, split among ``partners`` in proportion to capacity."""
    gain = capacities[pivot] - masses[pivot]
    loss = masses[pivot]
    if not gain or not loss:
        return
    cum_capacity = list(accumulate((capacities[i] for i in partners), initial=0))
    allocations = [(masses[i], capacities[i]) for i in partners]
    available = min(
        (mass * cum_capacity[-1] // capacity for mass, capacity in allocations),
        default=0,
    )
    headroom = min(
        (
            (capacity - mass) * cum_capacity[-1] // capacity
            for mass, capacity in allocations
        ),
        default=0,
    )
    if not must_settle:
        gain = min(gain, available)
        loss = min(loss, headroom)
    delta = gain if rng.random() * (gain + loss) < loss else -loss
    masses[pivot] += delta
    # If the partners cannot fully offset both outcomes, they offset the same fraction of each.
    transferred = int(
        delta * min(Fraction(available, gain or 1), Fraction(headroom, loss or 1), 1)
    )
    for i, (start, end) in zip(partners, pairwise(cum_capacity)):
        masses[i] -= (
            transferred * end // cum_capacity[-1]
            - transferred * start // cum_capacity[-1]
        )
