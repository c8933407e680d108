"""Exact substring deduplication of long byte strings using a distributed suffix array.

The full array is never materialised. Spark partitions suffixes into q-gram buckets by anchor (see
:mod:`taxonrisk.llm.core.anchors`), as text segments that each hold a run of suffixes. Suffixes with
the same first ``min_bytes`` bytes always share a bucket, so singleton buckets, the majority, are
dropped. Identical segments are counted and sorted only once. Each task then sorts the suffixes of a
few buckets by bucket-pointer refinement and compares adjacent suffixes.

A bucket that is too large for one task, such as the text around a common footer, is repartitioned
by longer q-grams. The recursion stops at the latest when q reaches ``min_bytes``.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.anchors import compute_anchor_runs, filter_recurring_anchors
from taxonrisk.llm.core.corpus import Corpus, join_documents, encode_utf8
from taxonrisk.llm.dedup.suffix_array import find_repeated_starts
from taxonrisk.operators.joins import lookup_join
from taxonrisk.runtime import Scratch, materialize

_RUN_SCHEMA = "row long, offset int, start int, windows int, anchor long, sightings int, digest long"
_SEGMENT_SCHEMA = "row long, offset int, anchor long, large boolean, data binary"
_REPEAT_SCHEMA = "row long, start int, windows int"
_REMOVAL_SCHEMA = "kept binary, spans array<struct<start: long, end: long>>"

# Each repartitioning of a bucket shrinks the part of a window outside its anchor by this factor.
_NARROWING_FACTOR = 12


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, sort_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to each document.

    Texts are encoded as UTF-8. A byte is removed if it lies in a substring of ``min_bytes`` bytes
    that also occurs elsewhere, in the same or another document. All occurrences are removed, even
    overlapping ones. ``removed_spans`` lists the maximal removed ranges, end exclusive.
    ``kept_bytes`` is the remainder, as binary, since a span boundary may split a character.
    ``sort_bytes`` is roughly how much a task sorts at a time and does not affect the result.

    Null text is treated as empty. Ids are ignored, so duplicate rows count as ordinary duplicates.
    Other columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    full_texts = corpus.as_bytes().select("row", lit(0).alias("offset"), "data")
    gram = math.ceil(min_bytes / 3)
    with Scratch(docs.sparkSession) as scratch:
        repeats = _find_repeats(full_texts, min_bytes, gram, sort_bytes, scratch)
        covered = array("start", col("start") + col("windows") + (min_bytes - 1))
        spans_by_row = materialize(
            repeats.groupBy("row").agg(collect_list(covered).alias("covered"))
        )
    rows = corpus.rows.join(spans_by_row, "row", "left")
    deduplicated = rows.withColumn(
        "cut",
        arrow_udf(_remove_covered_bytes, _REMOVAL_SCHEMA)(
            encode_utf8("text"), "covered"
        ),
    )
    return corpus.restore(
        deduplicated, removed_spans=col("cut.spans"), kept_bytes=col("cut.kept")
    )


def _find_repeats(
    fragments: DataFrame, window: int, gram: int, sort_bytes: int, scratch: Scratch
) -> DataFrame:
    """Find runs of repeated windows in ``fragments`` (``data`` at an ``offset`` in a ``row``)."""
    with Scratch(scratch.spark) as local_scratch:
        all_runs = fragments.mapInArrow(
            partial(_compute_runs, window, gram), _RUN_SCHEMA
        )
        runs = scratch.store(
            filter_recurring_anchors(all_runs, F.sum("sightings") > 1, local_scratch)
        )
    segments = scratch.store(
        runs.groupBy("anchor", "digest", "windows", "sightings").agg(
            count("*").alias("copies"),
            F.min(struct("row", "offset", "start")).alias("place"),
        )
    )
    duplicate_runs = runs.join(
        segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )

    unresolved = scratch.store(
        _select_unresolved_segments(
            segments, window, sort_bytes if gram < window else math.inf
        )
    )
    bytes_by_size_class = dict(unresolved.groupBy("large").sum("bytes").collect())
    ranges = unresolved.groupBy("row", "offset").agg(
        collect_list(struct("start", "bytes", "anchor", "large")).alias("cuts")
    )
    extracted = scratch.store(
        join_documents(ranges, fragments, ["row", "offset"]).mapInArrow(
            _extract_segments, _SEGMENT_SCHEMA
        )
    )

    shard_id = pmod(
        xxhash64("anchor"), lit(bytes_by_size_class.get(False, 0) // sort_bytes + 1)
    )
    shards = (
        extracted.filter("NOT large").withColumn("shard", shard_id).groupBy("shard")
    )
    repeats = shards.applyInArrow(_make_shard_sorter(window), _REPEAT_SCHEMA)
    if True in bytes_by_size_class:
        skewed_segments = extracted.filter("large").select("row", "offset", "data")
        next_gram = window - (window - gram) // _NARROWING_FACTOR
        repeats = repeats.unionByName(
            _find_repeats(skewed_segments, window, next_gram, sort_bytes, scratch)
        )
    return repeats.unionByName(duplicate_runs.select(repeats.columns))


def _compute_runs(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches):
        texts = batch["data"].to_pylist()
        data, offsets = b"".join(texts), arrays.compute_offsets(texts)
        runs = compute_anchor_runs(np.frombuffer(data, np.uint8), offsets, window, gram)
        starts = offsets[runs.text] + runs.start
        spans = map(
            slice, starts.tolist(), (starts + runs.windows + window - 1).tolist()
        )
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[span]) for span in spans), np.uint64
        )
        fragment_offsets = batch["offset"].to_numpy()[runs.text]
        yield pa.record_batch(
            {
                "row": batch["row"].take(runs.text),
                "offset": fragment_offsets,
                "start": fragment_offsets + runs.start,
                "windows": runs.windows,
                "anchor": runs.anchor,
                "sightings": runs.sightings,
                "digest": digests.view(np.int64),
            }
        )


def _select_unresolved_segments(
    segments: DataFrame, window: int, max_bucket_bytes: float
) -> DataFrame:
    """Select the distinct segments of buckets where sorting may find additional repeats."""
    segments = segments.withColumn("bytes", col("windows") + (window - 1))
    buckets = segments.groupBy("anchor").agg(
        ((F.sum("sightings") > 1) & (F.min("copies") == 1)).alias("open"),
        (F.sum("bytes") > max_bucket_bytes).alias("large"),
    )
    unresolved = lookup_join(segments, buckets.filter("open"), "anchor", "inner")
    return unresolved.select("place.*", "bytes", "anchor", "large")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches):
        texts = batch["data"].to_pylist()
        ranges = batch["cuts"].flatten()
        text_indices = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths())
        starts = (
            ranges.field("start").to_numpy() - batch["offset"].to_numpy()[text_indices]
        )
        locations = zip(
            text_indices.tolist(), starts.tolist(), ranges.field("bytes").to_pylist()
        )
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_indices),
                "offset": ranges.field("start"),
                "anchor": ranges.field("anchor"),
                "large": ranges.field("large"),
                "data": [
                    texts[i][start : start + size] for i, start, size in locations
                ],
            }
        )


def _make_shard_sorter(window: int):
    def sort_shard(segments: pa.Table) -> pa.Table:
        texts = segments["data"].to_pylist()
        offsets = arrays.compute_offsets(texts)
        starts = find_repeated_starts(
            b"".join(texts), arrays.full_window_mask(offsets, window), window
        )
        text_indices = arrays.segment_indices(starts, offsets)
        is_run_start = arrays.run_start_mask(
            starts - np.arange(len(starts))
        ) | arrays.run_start_mask(text_indices)
        run_starts = np.flatnonzero(is_run_start)
        shifts = segments["offset"].to_numpy() - offsets[:-1]
        return pa.table(
            {
                "row": segments["row"].take(text_indices[run_starts]),
                "start": (starts[run_starts] + shifts[text_indices[run_starts]]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )

    return sort_shard


def _remove_covered_bytes(data: pa.Array, covered: pa.Array) -> pa.Array:
    spans = [arrays.merge_spans(ranges or []) for ranges in covered.to_pylist()]
    kept_bytes = [
        b"".join(arrays.slices_outside_spans(text.as_py(), text_spans))
        for text, text_spans in zip(data, spans)
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = [pa.array(kept_bytes, pa.binary()), pa.array(spans, spans_type)]
    return pa.StructArray.from_arrays(fields, ["kept", "spans"])
