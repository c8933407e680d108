"""Extract terms from text: lowercase words and their stems, marked with a trailing ``*``.

The vocabulary grows with the corpus, so terms are kept in DataFrames. To avoid joining on every
word, tasks prefilter words with a bounded-size bitmap that rejects nearly all non-toxic ones.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    shiftright,
    when,
)

from taxonrisk.llm.core import arrays

_PUNCTUATION = (string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# Number of 64-bit bitmap words per term, up to a fixed cap. A fuller bitmap yields more false
# positives, which affects performance but not correctness.
_WORDS_PER_TERM = 64
MAX_BITMAP_WORDS = 1 << 20

_CHUNK_BYTES = 2 << 20

_PREFIX_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)


def normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in lowercase, with every word separator replaced by a space."""
    for chunk in arrays.chunk_slices(texts):
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts[chunk]), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        for text in cleaned.cast(pa.binary()).to_pylist():
            yield text.translate(_TO_SPACES)


def explode_terms(words: DataFrame, stem_lengths: Sequence[int]) -> DataFrame:
    """Explode each ``word`` into one row per ``term``: the word and its stems of each length."""
    stems = (
        expr(f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)")
        for n in stem_lengths
    )
    return words.withColumn("term", explode(array("word", *stems))).filter(
        "term IS NOT NULL"
    )


@dataclass(frozen=True)
class TermScreen:
    """A Bloom-style prefilter for words matching a term: no false negatives, few false positives.

    Stems are hashed on up to their first eight bytes; ``stem_widths`` lists the byte widths in use.
    Whole words are also hashed on their last eight bytes and their length.
    """

    bitmap: np.ndarray
    stem_lengths: Sequence[int]
    stem_widths: Sequence[int]

    @classmethod
    def of(cls, terms: DataFrame) -> "TermScreen":
        stem = when(col("term").endswith("*"), col("term"))
        width = when(stem.isNotNull(), least(octet_length(stem) - 1, lit(8)))
        size_aggs = (collect_set(size) for size in (length(stem) - 1, width))
        n_terms, lengths, widths = terms.agg(count("*"), *size_aggs).first()
        bitmap = np.zeros(
            min(_WORDS_PER_TERM * n_terms + 1, MAX_BITMAP_WORDS), np.int64
        )
        n_bits = 64 * len(bitmap)

        @arrow_udf("long")
        def hash_terms(batch: pa.Array) -> pa.Array:
            prefix_keys, word_keys = _compute_word_keys(pc.utf8_rtrim(batch, "*"))
            return pa.array(
                _hash_to_bit_positions(
                    np.where(pc.ends_with(batch, "*"), prefix_keys, word_keys), n_bits
                )
            )

        grouped_positions = terms.select(hash_terms("term").alias("place")).groupBy(
            shiftright("place", 6)
        )
        indices, bits = grouped_positions.agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        ).toArrow()
        bitmap[indices.to_numpy()] = bits.to_numpy()
        return cls(bitmap, sorted(lengths), widths)

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return the words of each text that pass the filter, including repeats."""
        candidates = [pa.array([], pa.list_(pa.string()))]
        for chunk in arrays.chunk_slices(texts, _CHUNK_BYTES):
            words = pc.ascii_split_whitespace(
                pa.array(normalize_texts(texts[chunk]), pa.string())
            )
            encoded = words.values.dictionary_encode()
            is_candidate = self._passes(encoded.dictionary)[encoded.indices.to_numpy()]
            offsets = np.append(0, np.cumsum(is_candidate))[words.offsets.to_numpy()]
            candidates.append(
                pa.ListArray.from_arrays(offsets, words.values.filter(is_candidate))
            )
        return pa.concat_arrays(candidates)

    def _passes(self, words: pa.Array) -> np.ndarray:
        prefix_keys, word_keys = _compute_word_keys(words)
        is_candidate = np.zeros(len(words), bool)
        for keys in (
            word_keys,
            *(prefix_keys & _PREFIX_MASKS[width] for width in self.stem_widths),
        ):
            positions = _hash_to_bit_positions(keys, 64 * len(self.bitmap))
            is_candidate |= self.bitmap[positions >> 6] >> (positions & 63) & 1 > 0
        return is_candidate & (pc.binary_length(words).to_numpy() > 0)


def _compute_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a prefix key and a whole-word key for each word.

    The prefix key is the first eight bytes. The word key also mixes in the last eight and the length.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")
    data = joined.cast(pa.binary())[0].as_py() + bytes(8)
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = pc.binary_length(words).to_numpy()
    ends = np.cumsum(sizes)
    widths = np.minimum(sizes, 8)
    prefix_keys, suffix_keys = (
        windows[ends - offset] & _PREFIX_MASKS[widths] for offset in (sizes, widths)
    )
    return prefix_keys, prefix_keys ^ arrays.mix64(
        suffix_keys + sizes.astype(np.uint64)
    )


def _hash_to_bit_positions(keys: np.ndarray, n_bits: int) -> np.ndarray:
    return (arrays.mix64(keys) % np.uint64(n_bits)).astype(np.int64)
