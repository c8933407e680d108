"""Exact deduplication using a multi-round (binomial) merge of sorted digest runs.

Each partition builds a sorted run with one entry per distinct text, ordered by digest. In each
round, partitions whose ids differ only in the next few bits exchange runs: each receives one digest
range (a slice) from all the others and merges them. Runs therefore cover more partitions and a
narrower digest range every round, while staying roughly the same size.

When digests tie during a merge, the full texts are fetched and compared. Only the smallest
identifier among equal texts advances, along with their total count. This avoids skew, since even a
text that makes up a third of the corpus is one entry per run, and hash collisions cannot affect the
result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.corpus import Corpus, join_documents
from taxonrisk.runtime import Scratch, materialize

# A task flushes its current run after buffering this many bytes of distinct texts and identifiers.
RUN_BYTES = 64 << 20
_IDENTIFIER_BYTES = 400

_DIGEST_BITS = 63

# Fields that uniquely identify and order rows. The rank is the id or its bitwise complement.
_IDENTIFIER_FIELDS = ("unnamed", "rank", "row")
_ENTRY_FIELDS = ("digest", *_IDENTIFIER_FIELDS, "copies")
_ENTRIES_TYPE = (
    "array<struct<digest: long, unnamed: boolean, rank: long, row: long, copies: long>>"
)
_RUN_SLICE_SCHEMA = f"origin int, slice long, entries {_ENTRIES_TYPE}"


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    bits_per_round: int = 4,
    digest_bits: int = _DIGEST_BITS,
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` columns.

    Texts are duplicates if they are byte-identical after ``normalise``. In each group, the row with
    the ``"smallest"`` or ``"largest"`` id is marked ``kept``, and its id is the group's ``keep_id``.
    Each round merges ``2 ** bits_per_round`` runs at once. Neither ``bits_per_round`` nor
    ``digest_bits`` affects the result.

    Null texts are treated as empty, and all empty texts form one group. Texts are compared in full,
    regardless of length. A row with a null ``doc_id`` is kept only if its group has no non-null id.
    Ties, such as repeated rows, are broken by input order, and every row counts towards
    ``group_size``. Other columns pass through, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    corpus = Corpus(docs)
    rank_mask = lit(0 if keep == "smallest" else -1).cast("long")
    data = normalise(coalesce(col("text"), lit(""))).cast("binary")
    texts = corpus.rows.select(
        isnull("doc_id").alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0))
        .bitwiseXOR(rank_mask)
        .alias("rank"),
        "row",
        data.alias("data"),
    )
    with Scratch(docs.sparkSession) as scratch:
        distinct_entries, merge_edges = _run_merge_tree(
            texts, bits_per_round, digest_bits, scratch
        )
        groups = distinct_entries.filter("copies > 1").select(
            "row",
            col("row").alias("keep_row"),
            when(~col("unnamed"), col("rank").bitwiseXOR(rank_mask)).alias("keep_id"),
            col("copies").alias("group_size"),
        )
        assignments = materialize(
            _propagate_group_results(groups, merge_edges, scratch)
        )
    is_unique = isnull("keep_row")
    return corpus.restore(
        corpus.rows.join(assignments, "row", "left"),
        keep_id=when(is_unique, col("doc_id")).otherwise(col("keep_id")),
        group_size=coalesce("group_size", lit(1)),
        kept=is_unique | (col("keep_row") == col("row")),
    )


def _run_merge_tree(
    texts: DataFrame, bits_per_round: int, digest_bits: int, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Return one entry per distinct text, and each level's edges from ``row`` to ``winner``.

    A round's span is the number of bits merged by the end of that round: the low bits of a run's
    ``origin``, and the same number of high digest bits, which identify its ``slice``.
    """
    depth = (
        texts.select(spark_partition_id()).groupBy().max().first()[0] or 0
    ).bit_length()
    spans = [*range(bits_per_round, depth, bits_per_round), depth]
    truncated_hash = shiftrightunsigned(xxhash64("data"), 64 - digest_bits)
    hashed_texts = texts.select(
        (spark_partition_id() % (1 << depth)).alias("origin"),
        shiftleft(truncated_hash, _DIGEST_BITS - digest_bits).alias("digest"),
        "data",
        *_IDENTIFIER_FIELDS,
    )
    leaves = scratch.store(
        hashed_texts.mapInArrow(
            partial(_build_initial_runs, spans[0]),
            f"{_RUN_SLICE_SCHEMA}, losers array<array<long>>",
        )
    )
    local_groups = leaves.select(
        inline(arrays_zip("entries.row", "losers")).alias("row", "losers")
    )
    run_slices = leaves.drop("losers")
    merge_edges = [_explode_merged_rows(local_groups)]

    for span, next_span in pairwise([*spans, depth]):
        nodes = run_slices.groupBy(shiftright("origin", span), "slice")
        merged = scratch.store(
            nodes.applyInArrow(
                _make_run_merger(next_span),
                f"{_RUN_SLICE_SCHEMA}, tied {_ENTRIES_TYPE}",
            )
        )
        verified = scratch.store(
            _verified(merged.select("origin", inline("tied")), texts)
        )
        merge_edges.append(_explode_merged_rows(verified))
        run_slices = merged.drop("tied").unionByName(
            _group_into_slices(verified, next_span)
        )
    return run_slices.select(inline("entries")), merge_edges


def _build_initial_runs(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted runs of one partition, deduplicating each locally on the full text."""
    ids_by_text, buffered_bytes = {}, 0
    for batch in arrays.iter_chunks(batches):
        for origin, digest, data, *identifier in zip(*batch.to_pydict().values()):
            ids = ids_by_text.setdefault((digest, data), [])
            buffered_bytes += _IDENTIFIER_BYTES + (0 if ids else len(data))
            ids.append(identifier)
            if buffered_bytes >= RUN_BYTES:
                yield _build_sorted_run(origin, ids_by_text, span)
                ids_by_text, buffered_bytes = {}, 0
    if ids_by_text:
        yield _build_sorted_run(origin, ids_by_text, span)


def _build_sorted_run(
    origin: int, ids_by_text: dict[tuple[int, bytes], list], span: int
) -> pa.RecordBatch:
    sorted_groups = sorted(
        (digest, sorted(ids)) for (digest, _), ids in ids_by_text.items()
    )
    fields = zip(*((digest, *ids[0], len(ids)) for digest, ids in sorted_groups))
    entries = pa.StructArray.from_arrays(list(map(pa.array, fields)), _ENTRY_FIELDS)
    duplicate_rows = pa.array(
        [[row for *_, row in ids[1:]] for _, ids in sorted_groups], pa.list_(pa.int64())
    )
    offsets, shuffle_keys = _partition_run(
        origin, entries.field("digest").to_numpy(), span
    )
    list_values = {"entries": entries, "losers": duplicate_rows}
    return pa.record_batch(
        shuffle_keys
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_values.items()
        }
    )


def _partition_run(
    origin: int, digests: np.ndarray, span: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return a run's slice offsets and shuffle keys for the round with the given ``span``."""
    slices = digests >> _DIGEST_BITS - span
    offsets = arrays.run_boundaries(slices)
    origins = np.full(len(offsets) - 1, origin, np.int32)
    return offsets, {"origin": origins, "slice": slices[offsets[:-1]]}


def _make_run_merger(next_span: int) -> Callable[[pa.Table], pa.Table]:
    def merge(run_slices: pa.Table) -> pa.Table:
        entries = pc.list_flatten(run_slices["entries"]).combine_chunks()
        # NumPy's stable sort is Timsort, which detects the presorted slices and only merges them.
        entries = entries.take(
            np.argsort(entries.field("digest").to_numpy(), kind="stable")
        )
        digests = entries.field("digest").to_numpy()
        is_group_start = arrays.run_start_mask(digests)
        is_unique = is_group_start & np.roll(is_group_start, -1)
        offsets, columns = _partition_run(
            pc.min(run_slices["origin"]).as_py(), digests, next_span
        )
        for name, mask in (("entries", is_unique), ("tied", ~is_unique)):
            filtered_offsets = np.append(0, np.cumsum(mask))[offsets]
            columns[name] = pa.ListArray.from_arrays(
                filtered_offsets, entries.filter(mask)
            )
        return pa.table(columns)

    return merge


def _verified(tied: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate ``tied`` entries by full text, listing the dropped rows in ``losers``."""
    grouped_by_text = join_documents(tied, texts.select("row", "data")).groupBy(
        "digest", "origin", "data"
    )
    deduplicated = grouped_by_text.agg(
        F.min(struct(*_IDENTIFIER_FIELDS)).alias("smallest"),
        F.sum("copies").alias("copies"),
        collect_list("row").alias("rows"),
    )
    duplicate_rows = array_remove("rows", col("smallest.row")).alias("losers")
    return deduplicated.select(
        "origin", "digest", "smallest.*", "copies", duplicate_rows
    )


def _group_into_slices(entries: DataFrame, span: int) -> DataFrame:
    run_slices = entries.groupBy(
        "origin", shiftright("digest", _DIGEST_BITS - span).alias("slice")
    )
    return run_slices.agg(
        sort_array(collect_list(struct(*_ENTRY_FIELDS))).alias("entries")
    )


def _explode_merged_rows(groups: DataFrame) -> DataFrame:
    return groups.select(col("row").alias("winner"), explode("losers").alias("row"))


def _propagate_group_results(
    groups: DataFrame, merge_edges: Sequence[DataFrame], scratch: Scratch
) -> DataFrame:
    """Propagate each group's result down the merge tree, where fan-out per row is bounded."""
    for edges in reversed(merge_edges):
        children = edges.join(groups.withColumnRenamed("row", "winner"), "winner").drop(
            "winner"
        )
        groups = scratch.store(groups.unionByName(children))
    return groups
