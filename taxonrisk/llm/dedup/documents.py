"""Near-duplicate document detection using MinHash LSH, odd sketches and exact verification.

Documents that match on a full band of MinHash samples are candidates. Each document's samples are
also compressed into a parity bitmap, its odd sketch (Mitzenmacher, Pagh and Pham, 2014). Shared
samples cancel in the XOR of two sketches, so its popcount estimates the size of the symmetric
difference, which makes it precise at high similarities. Candidates that pass the sketch filter are
verified on their full shingle sets.

Large near-duplicate clusters come with texts that fall just below the threshold for every member.
To avoid comparing them with each member, the remaining candidates are rebucketed by their rarest
shingles (prefix filtering).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    desc,
    first,
    floor,
    greatest,
    lit,
    log,
    row_number,
)

from taxonrisk.llm.core import arrays
from taxonrisk.llm.core.corpus import Corpus, join_documents, document_sort_key
from taxonrisk.llm.core.linking import SimilarityMeasure, assign_group_leaders
from taxonrisk.operators.joins import lookup_join
from taxonrisk.runtime import Scratch, materialize

_SIGNATURE_SCHEMA = "row long, doc_id long, digest binary, n_shingles long, bands array<long>, sketch array<long>"
_SHINGLE_SCHEMA = "bucket long, node long, group long, extent long"

# The sketch filter accepts estimates up to this many standard deviations below the threshold.
_SKETCH_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash signature parameters. The defaults miss 4 in a million pairs at similarity 0.75."""

    shingle_words: int = 5
    bands: int = 64
    band_samples: int = 6
    sketch_words: int = 16
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text. A short text forms a single shingle."""
        word_hashes, offsets = arrays.hash_words([text.lower() for text in texts])
        ngram_hashes = arrays.hash_ngrams(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    arrays.hash_ngrams(word_hashes[start:end], end - start)
                )
            else:
                hashes = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                shingle_sets.append(hashes[arrays.run_start_mask(hashes)])
        return shingle_sets

    def sample(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per non-empty set, with a hash of its minimum under each permutation."""
        elements = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        starts = arrays.compute_offsets(shingle_sets)[:-1]
        factors = (
            np.random.default_rng(self.seed).integers(1 << 32, size=self.samples) | 1
        )
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(elements * factor, starts)
                for factor in factors.astype(np.uint32)
            ]
        )
        return arrays.mix64(
            min_hashes | np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        )

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        return samples.reshape(len(samples), self.bands, -1).sum(axis=2).view(np.int64)

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build a parity bitmap for each row by toggling one bit per sample."""
        bit_positions = samples % np.uint64(64 * self.sketch_words)
        sketches = np.zeros((len(samples), self.sketch_words), np.uint64)
        indices = (
            np.arange(len(samples))[:, None],
            (bit_positions >> np.uint64(6)).astype(np.intp),
        )
        np.bitwise_xor.at(
            sketches, indices, np.uint64(1) << (bit_positions & np.uint64(63))
        )
        return sketches.view(np.int64)

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two odd sketches; return 0 if they appear unrelated."""
        n_bits = 64 * self.sketch_words
        popcount = sum(
            bit_count(a[i].bitwiseXOR(b[i])) for i in range(self.sketch_words)
        )
        return greatest(
            1 + n_bits / (4 * self.samples) * log(1 - 2 * popcount / n_bits), lit(0.0)
        )

    def deviation(self, similarity: float) -> float:
        """Return the standard deviation of :meth:`estimate` due to sampling and bit collisions."""
        n_bits = 64 * self.sketch_words
        load = 8 * self.samples * (1 - similarity) / n_bits
        collision_variance = (
            n_bits * (math.exp(load) - 1 - load) / (16 * self.samples**2)
        )
        return math.sqrt(
            similarity * (1 - similarity) / self.samples + collision_variance
        )


def mark_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Words are split on ASCII whitespace and A-Z is lowercased. Documents are linked if their word
    shingle sets have a Jaccard similarity of at least ``threshold``. ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``kept`` marks exactly one row per component.

    A text that is null or has no words has no shingles or links and is kept. A null ``doc_id``
    sorts last. Ties for the smallest id, such as duplicate rows, keep the first row in input order.
    Other columns pass through, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    texts = corpus.as_bytes()
    min_estimate = threshold - _SKETCH_TOLERANCE * minhash.deviation(threshold)
    exact_threshold = Fraction(str(threshold))
    with Scratch(docs.sparkSession) as scratch:
        similarity = SimilarityMeasure(
            plausible=lambda a, b: minhash.estimate(a, b) >= min_estimate,
            content=partial(_fetch_variant_texts, texts),
            confirmed=_make_exact_similarity_check(
                minhash.shingle_words, exact_threshold
            ),
            refine=partial(
                _bucket_by_prefix_filter, texts, minhash, exact_threshold, scratch
            ),
        )
        signatures = scratch.store(
            texts.mapInArrow(partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA)
        )
        variants = scratch.store(_deduplicate_shingle_sets(signatures))
        leaders = assign_group_leaders(
            variants, col("bands"), similarity, scratch
        ).select("digest", "leader")
        assignments = materialize(
            signatures.join(leaders, "digest").select("row", "n_shingles", "leader")
        )
    return corpus.restore(
        corpus.rows.join(assignments, "row", "left"),
        n_shingles=coalesce("n_shingles", lit(0)),
        component_id=coalesce("leader.doc_id", "doc_id"),
        kept=coalesce("leader.row", "row") == col("row"),
    )


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a signature for each document that contains at least one word."""
    for batch in arrays.iter_chunks(batches):
        shingle_sets = minhash.shingles(batch["data"].to_pylist())
        batch = batch.filter([len(shingles) > 0 for shingles in shingle_sets])
        shingle_sets = [shingles for shingles in shingle_sets if len(shingles)]
        if shingle_sets:
            samples = minhash.sample(shingle_sets)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "bands": list(minhash.band_keys(samples)),
                    "sketch": list(minhash.odd_sketches(samples)),
                }
            )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Keep one row per shingle set so that exact duplicates never inflate a bucket."""
    variants = signatures.groupBy("digest").agg(
        F.min(document_sort_key()).alias("first"),
        first("bands").alias("bands"),
        first("sketch").alias("sketch"),
    )
    return variants.withColumn("node", col("first.row"))


def _fetch_variant_texts(texts: DataFrame, variants: DataFrame) -> DataFrame:
    rows = variants.select("node", "first.row")
    return join_documents(rows, texts).withColumnRenamed("data", "content")


def _bucket_by_prefix_filter(
    texts: DataFrame,
    minhash: MinHash,
    threshold: Fraction,
    scratch: Scratch,
    variants: DataFrame,
) -> DataFrame:
    """Build candidate buckets by prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).

    With shingles sorted rarest first, two sets can overlap only from their first common shingle
    onwards. That shingle's position gives an upper bound (``reach``) on the size of a matching set.
    """
    rows = join_documents(variants.select("node", "group", "first.row"), texts)
    shingles = scratch.store(
        rows.mapInArrow(partial(_explode_shingles, minhash), _SHINGLE_SCHEMA)
    )
    counts = shingles.groupBy("bucket").count()
    shared_shingles = lookup_join(
        shingles, counts.filter("count > 1"), "bucket", "inner"
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = floor(
        suffix_length.cast("long") * (numerator + denominator) / numerator
    ) - col("extent")
    buckets = shared_shingles.select(
        "bucket", "node", "group", "extent", max_match_size.alias("reach")
    )
    return buckets.filter(denominator * col("reach") >= numerator * col("extent"))


def _explode_shingles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches):
        shingle_sets = minhash.shingles(batch["data"].to_pylist())
        sizes = [len(shingles) for shingles in shingle_sets]
        node_columns = np.repeat([batch["node"], batch["group"], sizes], sizes, axis=1)
        columns = [np.concatenate(shingle_sets).view(np.int64), *node_columns]
        yield pa.record_batch(columns, ["bucket", "node", "group", "extent"])


def _make_exact_similarity_check(shingle_words: int, threshold: Fraction):
    """Build a UDF that checks the exact Jaccard similarity of two texts' unhashed shingles."""

    def build_shingle_set(data: bytes) -> set[tuple[bytes, ...]]:
        words = data.lower().split()
        return set(zip(*(words[i:] for i in range(min(shingle_words, len(words))))))

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        cached_shingle_set = lru_cache(maxsize=2)(build_shingle_set)
        results = []
        for a, b in zip(
            map(cached_shingle_set, left.to_pylist()),
            map(cached_shingle_set, right.to_pylist()),
        ):
            overlap = len(a & b)
            results.append(overlap >= threshold * (len(a) + len(b) - overlap))
        return pa.array(results, pa.bool_())

    return is_similar
