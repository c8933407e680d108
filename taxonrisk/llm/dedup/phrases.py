"""Remove passages that a document shares with earlier documents, using Aho-Corasick automata.

1. Use anchors (see :mod:`taxonrisk.llm.core.anchors`) to prune most runs of windows. Fingerprints
   then confirm which remaining runs repeat and where they first occur. Whole runs are
   fingerprinted, as are individual windows where different runs share an anchor.
2. Merge consecutive windows with consecutive source positions into passages, and extract their text
   from the source document.
3. Hash-partition the corpus into small shards and route each passage to the shards it repeats in.
   A task compiles a shard's passages into an automaton and scans the shard's documents with it.

Automaton size therefore scales with the shard rather than the corpus, and each document is scanned
once. Words are removed only where the automaton finds an exact match.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.anchors import compute_anchor_runs, filter_recurring_anchors
from taxonrisk.llm.core.corpus import Corpus, join_documents
from taxonrisk.runtime import Scratch, materialize

_RUN_SCHEMA = (
    "row long, doc_id long, start int, windows int, anchor long, fingerprint long"
)
_SINGLE_WINDOW_SCHEMA = f"{_RUN_SCHEMA}, offset int"
_PASSAGE_SCHEMA = "row long, start int, end int, first_doc_id long, phrase binary"
_REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)

# Runs that match on all of these keys are assumed to contain the same words.
_RUN_KEYS = ["anchor", "fingerprint", "windows"]

_PART_WORDS = 128


def remove_repeated_phrases(
    docs: DataFrame, window: int = 13, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove repeated passages from ``text``; add ``n_words``, ``n_removed`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalisation. A word and its trailing
    whitespace are removed if it is part of ``window`` consecutive words that also occur in a
    document with a smaller ``doc_id``. ``removed_spans`` lists the maximal removed word ranges, end
    exclusive. Each automaton scans about ``shard_bytes`` of text, which does not affect the result.

    A null text stays null and has zero words. Rows with the same id, such as repeated rows, are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    texts = corpus.as_bytes()
    total_bytes = texts.agg(F.sum(F.length("data") + 16)).first()[0] or 0
    shard = pmod(xxhash64("row"), lit(total_bytes // shard_bytes + 1)).alias("shard")
    with Scratch(docs.sparkSession) as scratch:
        repeated_runs = _find_repeated_runs(
            texts.filter("doc_id IS NOT NULL"), window, scratch
        )
        shard_spans = scratch.store(_get_shard_passages(repeated_runs, shard, window))
        spans_by_row = shard_spans.groupBy("row").agg(
            collect_set(array("start", "end")).alias("cuts")
        )
        passage_texts = join_documents(scratch.store(spans_by_row), texts).mapInArrow(
            _extract_passages, _PASSAGE_SCHEMA
        )
        shard_passages = shard_spans.join(passage_texts, ["row", "start", "end"])
        passages = materialize(shard_passages.select("shard", "first_doc_id", "phrase"))

    sharded_docs = corpus.rows.withColumn("text", col("text").cast("binary")).select(
        "*", shard
    )
    removal_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    shards = sharded_docs.groupBy("shard").cogroup(passages.groupBy("shard"))
    cleaned = shards.applyInArrow(
        _clean_shard, StructType([*sharded_docs.schema, *removal_schema])
    )
    removal_columns = {name: col(name) for name in removal_schema.names}
    return corpus.restore(cleaned, text=col("text").cast("string"), **removal_columns)


def _find_repeated_runs(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Find runs of windows that also occur under a smaller id, at ``origin`` in ``origin_row``."""
    has_multiple_ids = F.min("doc_id") < F.max("doc_id")
    with Scratch(scratch.spark) as stage_scratch:
        all_runs = texts.mapInArrow(partial(_compute_runs, window), _RUN_SCHEMA)
        runs = scratch.store(
            filter_recurring_anchors(all_runs, has_multiple_ids, stage_scratch)
        )
    earliest_runs = scratch.store(_get_earliest_runs(runs))
    with Scratch(scratch.spark) as stage_scratch:
        shared_anchor_runs = filter_recurring_anchors(
            earliest_runs, has_multiple_ids, stage_scratch
        )
        runs_agg = collect_list(struct("start", "windows", "anchor")).alias("runs")
        candidates = join_documents(
            stage_scratch.store(shared_anchor_runs.groupBy("row").agg(runs_agg)), texts
        )
        windows = scratch.store(
            candidates.mapInArrow(
                partial(_explode_windows, window), _SINGLE_WINDOW_SCHEMA
            )
        )
    return _expand_to_all_occurrences(
        runs,
        earliest_runs,
        _get_later_runs(windows, scratch.store(_get_earliest_runs(windows))),
    )


def _expand_to_all_occurrences(
    runs: DataFrame, earliest_runs: DataFrame, repeated_windows: DataFrame
) -> DataFrame:
    """Return the repeated ranges for every occurrence of each run.

    Occurrences above a run's smallest ``doc_id`` are repeats in full. The run may also occur several
    times under that id. Only one of those was checked window by window, and its matches apply to
    all of them.
    """
    partial_matches = repeated_windows.groupBy(
        "row", expr("start - offset AS start")
    ).agg(
        collect_list(struct("offset", "windows", "origin_row", "origin")).alias(
            "in_part"
        )
    )
    matched_runs = earliest_runs.join(partial_matches, ["row", "start"], "left").filter(
        "recurs OR in_part IS NOT NULL"
    )
    full_match_sql = "array(struct(0 AS offset, windows, row AS origin_row, start AS origin)) AS whole"
    match_lookup = matched_runs.selectExpr(
        *_RUN_KEYS, "doc_id AS first_doc_id", full_match_sql, "in_part"
    )
    repeated_runs = runs.join(match_lookup, _RUN_KEYS).selectExpr(
        "row", "start", "inline(IF(doc_id > first_doc_id, whole, in_part))"
    )
    return repeated_runs.withColumn("start", col("start") + col("offset"))


def _get_earliest_runs(runs: DataFrame) -> DataFrame:
    """Return one occurrence per run from its smallest id, and whether it ``recurs`` under others."""
    return runs.groupBy(*_RUN_KEYS).agg(
        F.min("doc_id").alias("doc_id"),
        min_by("row", "doc_id").alias("row"),
        min_by("start", "doc_id").alias("start"),
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
    )


def _get_later_runs(runs: DataFrame, earliest_runs: DataFrame) -> DataFrame:
    origin_columns = ["doc_id AS first_doc_id", "row AS origin_row", "start AS origin"]
    origins = earliest_runs.filter("recurs").selectExpr(*_RUN_KEYS, *origin_columns)
    return runs.join(origins, _RUN_KEYS).filter("doc_id > first_doc_id")


def _compute_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches):
        hashes, offsets = arrays.hash_words(batch["data"].to_pylist())
        runs = compute_anchor_runs(
            hashes, offsets, window, gram=math.ceil(0.45 * window)
        )
        starts = np.flatnonzero(arrays.full_window_mask(offsets, window))
        window_hashes = arrays.hash_ngrams(hashes, window)[starts]
        _, positions = arrays.expand_segments(runs.windows)
        weighted_hashes = window_hashes.view(np.int64) * (2 * positions + 1)
        yield pa.record_batch(
            {
                "row": batch["row"].take(runs.text),
                "doc_id": batch["doc_id"].take(runs.text),
                "start": runs.start,
                "windows": runs.windows,
                "anchor": runs.anchor,
                "fingerprint": np.add.reduceat(
                    weighted_hashes, np.flatnonzero(positions == 0)
                ),
            }
        )


def _explode_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``runs`` into single-window runs, each with its ``offset`` in the original run."""
    for batch in arrays.iter_chunks(batches):
        hashes, offsets = arrays.hash_words(batch["data"].to_pylist())
        runs = batch["runs"].flatten()
        run_indices, positions = arrays.expand_segments(
            runs.field("windows").to_numpy()
        )
        doc_indices = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())[
            run_indices
        ]
        starts = runs.field("start").to_numpy()[run_indices] + positions
        fingerprints = arrays.hash_ngrams(hashes, window)[offsets[doc_indices] + starts]
        yield pa.record_batch(
            {
                "row": batch["row"].take(doc_indices),
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts.astype(np.int32),
                "windows": np.ones(len(run_indices), np.int32),
                "anchor": runs.field("anchor").take(run_indices),
                "fingerprint": fingerprints.view(np.int64),
                "offset": positions.astype(np.int32),
            }
        )


def _get_shard_passages(
    repeated_runs: DataFrame, shard: Column, window: int
) -> DataFrame:
    """Return the source word spans (``row``, ``start``, ``end``) for each shard's automaton.

    Runs that are adjacent in both the document and its source are merged. Long passages are split
    into overlapping chunks, at the same source positions for every document.
    """
    alignment_keys = [
        "row",
        "origin_row",
        expr("start - origin"),
        expr(f"origin div {_PART_WORDS}"),
    ]
    aligned = repeated_runs.groupBy(*alignment_keys).agg(
        collect_list("origin").alias("starts"),
        expr("collect_list(origin + windows) AS ends"),
    )
    starts = sort_array(array_except("starts", "ends"))
    ends = sort_array(array_except("ends", "starts"))
    passage = inline(arrays_zip(starts, ends)).alias("start", "end")
    passages = aligned.select(shard, col("origin_row").alias("row"), passage)
    return passages.withColumn("end", col("end") + (window - 1)).distinct()


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "end", "first_doc_id", "phrase"]
    schema = pa.schema(
        zip(names, [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()])
    )
    for batch in arrays.iter_chunks(batches):
        passages = []
        for source_doc in batch.to_pylist():
            words = source_doc["data"].split()
            passages += [
                (
                    source_doc["row"],
                    start,
                    end,
                    source_doc["doc_id"],
                    b" ".join(words[start:end]),
                )
                for start, end in source_doc["cuts"]
            ]
        yield pa.record_batch(list(zip(*passages)), schema)


def _join_and_pad_words(words: bytes) -> str:
    """Decode single-spaced words and pad with spaces so the automaton matches only whole words."""
    return f" {words.decode('latin-1')} "


def _build_automaton(passages: pa.Table) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    earliest = passages.group_by("phrase", use_threads=False).aggregate(
        [("first_doc_id", "min")]
    )
    for passage in earliest.to_pylist():
        phrase = passage["phrase"]
        automaton.add_word(
            _join_and_pad_words(phrase),
            (passage["first_doc_id_min"], phrase.count(b" ") + 1),
        )
    automaton.make_automaton()
    return automaton


def _find_occurrences(
    automaton: ahocorasick.Automaton, doc_id: int | None, words: list[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the word spans in a document that match a passage from a smaller ``doc_id``."""
    if doc_id is None or not len(automaton):
        return
    text = _join_and_pad_words(b" ".join(words))
    char_offset, word_offset = 0, 0
    for match_end, (first_doc_id, length) in automaton.iter(text):
        if first_doc_id < doc_id:
            word_offset += text.count(" ", char_offset, match_end)
            char_offset = match_end
            yield word_offset - length, word_offset


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    indent = text[: len(text) - len(text.lstrip())]
    tokens = re.findall(rb"\S+\s*", text)
    return indent + b"".join(
        chain.from_iterable(arrays.slices_outside_spans(tokens, spans))
    )


def _clean_shard(documents: pa.Table, passages: pa.Table) -> pa.Table:
    automaton = _build_automaton(passages)
    texts = []
    n_words = []
    n_removed = []
    removed_spans = []
    for doc_id, text in zip(
        documents["doc_id"].to_pylist(), documents["text"].to_pylist()
    ):
        words = (text or b"").split()
        spans = arrays.merge_spans(_find_occurrences(automaton, doc_id, words))
        texts.append(_remove_word_spans(text, spans) if spans else text)
        n_words.append(len(words))
        n_removed.append(sum(end - start for start, end in spans))
        removed_spans.append(spans)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    text_index = documents.schema.get_field_index("text")
    return (
        documents.set_column(
            text_index, "text", pa.array(texts, documents["text"].type)
        )
        .append_column("n_words", pa.array(n_words, pa.int64()))
        .append_column("n_removed", pa.array(n_removed, pa.int64()))
        .append_column("removed_spans", pa.array(removed_spans, spans_type))
    )
