"""Corpus-wide link counts for two tokenizers, computed from an inverted index of token id pairs.

Documents are numbered in blocks. For each linked id pair and block, the index stores compressed
bitmaps of which documents contain the pair and how often. Each task writes partial bitmaps for its
texts, which are then OR-merged. Popcounts give each pair's document and link counts without
materializing a row per link, and the same bitmaps map the totals back to the documents. Even the
most frequent pair takes only one row per block, which avoids skew.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    pmod,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from taxonrisk.llm.alignment import bitmaps
from taxonrisk.llm.alignment.tokens import Aligner, TokenizerPair
from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.corpus import Corpus
from taxonrisk.operators.joins import lookup_join
from taxonrisk.runtime import Scratch, materialize

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
SCORE_COLUMNS = ("n_best", "count_sum", "n_unshared")

# Texts are aligned in chunks of this size. Larger chunks reuse more words but need more memory.
PORTION_BYTES = 4 << 20

# Number of hash partitions for the pairs in each block.
_NUM_SHARDS = 8

# The single pass over the texts emits two row types, each populating one of these columns.
_ALIGNMENT_SCHEMA = f"""
    document struct<row: long, {", ".join(f"{name}: long" for name in COUNT_COLUMNS)}, groups: string>,
    postings struct<block: long, pair: long, planes: binary>
"""
_INDEX_SCHEMA = "block long, pair long, planes binary, n_documents long, n_links long"
_SCORE_SCHEMA = ", ".join(f"{name} long" for name in ("row", *SCORE_COLUMNS))


class Alignment(NamedTuple):
    """The ``documents`` with their alignment results, and all linked token id ``pairs``.

    Each pair has ``a_id``, ``b_id``, ``n_documents`` and ``n_links``, and is ``best`` if no other
    pair with the same B id has more links. The best pairs map one vocabulary onto the other.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
) -> Alignment:
    """Add ``COUNT_COLUMNS``, ``SCORE_COLUMNS`` and ``groups`` to each document and count id pairs.

    Both tokenizers encode the text with a leading space, treating special tokens as plain text.
    An A token and a B token are linked if their byte spans overlap, and a group ends at each shared
    token boundary. ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``; see :func:`parse_groups`.
    This is longer than the text, so ``transform_groups`` can shrink it before it is persisted.

    For each document, ``n_best`` counts the links whose pair is best, ``count_sum`` sums each link's
    corpus-wide pair count, and ``n_unshared`` counts the links whose pair is in no other document.

    Text that is null, empty or does not round-trip byte for byte through both tokenizers has no
    tokens: its counts and scores are 0 and its groups are empty. Text is never truncated. Document
    ids are ignored, and duplicate rows are counted separately. Other columns pass through, and
    empty input produces empty DataFrames.
    """
    corpus = Corpus(docs)
    with Scratch(docs.sparkSession) as scratch:
        aligned = corpus.as_bytes().mapInArrow(
            partial(_align_batches, tokenizers), _ALIGNMENT_SCHEMA
        )
        document = col("document").withField(
            "groups", transform_groups(col("document.groups"))
        )
        aligned = scratch.store(aligned.withColumn("document", document))
        fragments = aligned.filter("postings IS NOT NULL").select("postings.*")
        index = scratch.store(
            _group_by_shard(fragments).applyInArrow(
                _merge_index_fragments, _INDEX_SCHEMA
            )
        )
        pairs = materialize(_aggregate_pair_totals(index))
        doc_stats = aligned.filter("document IS NOT NULL").select("document.*")
        results = materialize(
            doc_stats.join(_compute_scores(index, pairs), "row", "left")
        )
    metrics = {
        name: coalesce(name, lit(0)) for name in (*COUNT_COLUMNS, *SCORE_COLUMNS)
    }
    id_exprs = ["int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id"]
    return Alignment(
        corpus.restore(
            corpus.rows.join(results, "row"), **metrics, groups=col("groups")
        ),
        pairs.selectExpr(*id_exprs, "n_documents", "n_links", "best"),
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized ``groups`` into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(
            a_ids.cast("array<int>").alias("a_ids"),
            b_ids.cast("array<int>").alias("b_ids"),
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _align_batches(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = None
    for chunk in arrays.iter_chunks(batches, PORTION_BYTES):
        aligner = aligner or Aligner(tokenizers)
        for block_slice in arrays.run_slices(
            chunk["row"].to_numpy() >> bitmaps.BLOCK_BITS
        ):
            outputs = _align_and_index_block(aligner, chunk[block_slice])
            for rows in outputs.values():
                yield pa.record_batch(
                    {
                        name: (
                            rows if rows is column else pa.nulls(len(rows), column.type)
                        )
                        for name, column in outputs.items()
                    }
                )


def _align_and_index_block(
    aligner: Aligner, batch: pa.RecordBatch
) -> dict[str, pa.StructArray]:
    """Align a batch of texts from one block, returning document results and partial postings."""
    aligned = aligner.align(batch["data"].to_pylist())
    blocks, doc_indices = np.divmod(batch["row"].to_numpy(), bitmaps.BLOCK_DOCUMENTS)
    link_doc_indices = np.repeat(
        doc_indices.astype(np.int16), aligned.counts["n_links"]
    )
    cells = bitmaps.from_occurrences(aligned.links.values.to_numpy(), link_doc_indices)
    keys, planes = bitmaps.pack_cells(cells)
    outputs = {
        "document": {"row": batch["row"], **aligned.counts, "groups": aligned.groups},
        "postings": {
            "block": np.full(len(keys), blocks[0]),
            "pair": aligned.pairs[keys],
            "planes": planes,
        },
    }
    return {
        name: pa.record_batch(columns).to_struct_array()
        for name, columns in outputs.items()
    }


def _group_by_shard(df: DataFrame) -> GroupedData:
    return df.groupBy("block", pmod(xxhash64("pair"), lit(_NUM_SHARDS)))


def _merge_index_fragments(fragments: pa.Table) -> pa.Table:
    pairs, keys = np.unique(fragments["pair"].to_numpy(), return_inverse=True)
    cells = bitmaps.or_merged(bitmaps.unpack_cells(keys, fragments["planes"]))
    n_documents, n_links = bitmaps.counts(cells)
    return pa.table(
        {
            "block": fragments["block"][: len(pairs)],
            "pair": pairs,
            "planes": bitmaps.pack_cells(cells)[1],
            "n_documents": n_documents,
            "n_links": n_links,
        }
    )


def _aggregate_pair_totals(index: DataFrame) -> DataFrame:
    """Sum counts per pair and flag the best per B id. A's vocabulary size bounds each window."""
    totals = index.groupBy("pair").agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_links"))
    )
    max_links = F.max("n_links").over(Window.partitionBy(col("pair") % (1 << 32)))
    return totals.withColumn("best", col("n_links") == max_links)


def _compute_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``SCORE_COLUMNS`` per ``row`` with links, keeping large bitmaps out of the join."""
    pair_weights = pairs.selectExpr(
        "pair", "int(best)", "n_links", "int(n_documents = 1)"
    )
    block_weights = lookup_join(
        index.select("block", "pair"),
        pair_weights.toDF("pair", *SCORE_COLUMNS),
        "pair",
        "inner",
    )
    # Alias the columns: Spark rejects a cogroup of DataFrames sharing a column from the same scan.
    postings = index.select(
        *(col(name).alias(name) for name in ("block", "pair", "planes"))
    )
    partial_scores = (
        _group_by_shard(postings)
        .cogroup(_group_by_shard(block_weights))
        .applyInArrow(_score_postings, _SCORE_SCHEMA)
    )
    return partial_scores.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in SCORE_COLUMNS)
    )


def _score_postings(postings: pa.Table, priced: pa.Table) -> pa.Table:
    priced = priced.sort_by("pair")
    keys = np.searchsorted(priced["pair"].to_numpy(), postings["pair"].to_numpy())
    weights = np.stack([priced[name].to_numpy() for name in SCORE_COLUMNS])
    totals = bitmaps.weighted_sums(
        bitmaps.unpack_cells(keys, postings["planes"]), weights
    )
    doc_indices = np.flatnonzero(totals.any(axis=0))
    row_ids = postings["block"][0].as_py() * bitmaps.BLOCK_DOCUMENTS + doc_indices
    return pa.table(
        {
            "row": row_ids,
            **{name: total[doc_indices] for name, total in zip(SCORE_COLUMNS, totals)},
        }
    )
