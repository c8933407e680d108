"""NumPy helpers for vectorised processing of text batches.

Texts are concatenated into one array of symbols (bytes or word hashes). ``offsets`` holds the start
position of each text, followed by the end position of the last one.
"""

from collections.abc import Iterable, Iterator, Sequence, Sized
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in chunks.
PORTION_BYTES = 1 << 18


def chunk_slices(data: pa.Array, chunk_bytes: int = PORTION_BYTES) -> Iterator[slice]:
    """Slice a text column into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    return run_slices(
        np.cumsum(pc.binary_length(data).to_numpy() + 16, dtype=np.int64) // chunk_bytes
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by applying :func:`chunk_slices` to the ``data`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["data"], chunk_bytes)
    )


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal ``values``."""
    return starmap(slice, pairwise(run_boundaries(values).tolist()))


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``, followed by the last run's end."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def compute_offsets(texts: Sequence[Sized]) -> np.ndarray:
    return np.cumsum([0, *map(len, texts)], dtype=np.int64)


def segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` within each segment defined by ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment ``lengths`` to each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - (np.cumsum(lengths) - lengths)[segment_ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, and the offsets of the texts in the hash array.

    Words are split on ASCII whitespace and read eight bytes at a time.
    """
    data = b" ".join([b"", *texts, b" " * 8])
    symbols = np.frombuffer(data, np.uint8)
    is_space = (symbols == ord(" ")) | (symbols >= ord("\t")) & (symbols <= ord("\r"))
    starts, ends = np.flatnonzero(run_start_mask(is_space))[1:].reshape(-1, 2).T
    word_indices, block_indices = expand_segments((ends - starts + 7) >> 3)
    block_starts = starts[word_indices] + 8 * block_indices
    remaining_bytes = (ends[word_indices] - block_starts).astype(np.uint64)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[block_starts]
    block_hashes = mix64(
        (blocks << 64 - 8 * np.minimum(remaining_bytes, 8))
        + remaining_bytes * HASH_MULTIPLIER
    )
    offsets = np.searchsorted(
        starts, compute_offsets(texts) + np.arange(len(texts) + 1)
    )
    return np.add.reduceat(block_hashes, np.flatnonzero(block_indices == 0)), offsets


def doubling_steps(size: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``size`` by merging it with a shifted copy."""
    span = 1
    while span < size:
        step = min(span, size - span)
        span += step
        yield step


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each complete n-gram of ``size`` symbols."""
    hashes = symbols.astype(np.uint64, copy=False)
    for step in doubling_steps(size):
        combined = hashes[:-step] * HASH_MULTIPLIER
        combined += hashes[step:]
        combined ^= combined >> np.uint64(29)
        hashes = combined
    return hashes


def full_window_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``size`` symbols fits within one text."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - size + 1, 0)
    repeats = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), repeats)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def slices_outside_spans(
    items: Sequence, spans: Sequence[tuple[int, int]]
) -> Iterator[Sequence]:
    """Return the slices of ``items`` before, between and after the already merged ``spans``."""
    boundaries = [0, *chain.from_iterable(spans), len(items)]
    return (items[start:end] for start, end in zip(boundaries[::2], boundaries[1::2]))
