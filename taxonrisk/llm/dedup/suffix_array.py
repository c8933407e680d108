"""Task-local suffix sorting by bucket-pointer refinement (Schuermann and Stoye, 2007)."""

import numpy as np

from taxonrisk.llm.core import arrays

GRAM_BYTES = 8

# Buckets are refined in batches of about this many suffixes.
_LOT = 1 << 14


def _encode_ngrams(data: bytes) -> np.ndarray:
    """Encode the ``GRAM_BYTES`` bytes at each position as an order-preserving integer."""
    padded = data + bytes(GRAM_BYTES)
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return suffix positions, with suffixes of at least ``depth`` bytes sorted by that prefix.

    Suffixes are first bucketed by their leading bytes, and each points to the first slot of its
    bucket. Suffixes in a bucket share a prefix up to some offset, so sorting them by the pointer of
    the suffix at that offset splits the bucket without reading the text. Pointers are updated after
    each batch of buckets, so later batches in the same pass use the refined pointers.
    """
    ngrams = _encode_ngrams(data)
    order = np.argsort(ngrams)
    pointers = np.full(len(data) + depth, -1)
    slots = _split_buckets(order, pointers, np.arange(len(data)), ngrams[order])
    offset = GRAM_BYTES
    while len(slots) and offset < depth:
        bucket_starts = np.flatnonzero(pointers[order[slots]] == slots)
        batches = np.split(
            slots, bucket_starts[arrays.run_start_mask(bucket_starts // _LOT)][1:]
        )
        slots = np.concatenate(
            [_refine_buckets(order, pointers, batch, offset) for batch in batches]
        )
        offset *= 2
    return order


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, offset: int
) -> np.ndarray:
    suffixes = order[slots]
    keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
    sort_indices = np.argsort(keys)
    order[slots] = suffixes[sort_indices]
    return _split_buckets(order, pointers, slots, keys[sort_indices])


def _split_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create a bucket per run of equal ``keys`` and return the slots in non-singleton buckets."""
    is_bucket_start = arrays.run_start_mask(keys)
    pointers[order[slots]] = np.maximum.accumulate(slots * is_bucket_start)
    return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def find_repeated_starts(data: bytes, eligible: np.ndarray, length: int) -> np.ndarray:
    """Return sorted ``eligible`` positions whose next ``length`` bytes repeat at another of them."""
    order = sort_suffixes(data, length)
    order = order[eligible[order]]
    ngrams = _encode_ngrams(data)
    lower, upper = order[:-1], order[1:]
    for offset in reversed(range(0, length, GRAM_BYTES)):
        excess_bits = np.uint64(8 * max(offset + GRAM_BYTES - length, 0))
        is_equal = (ngrams[lower + offset] ^ ngrams[upper + offset]) >> excess_bits == 0
        lower, upper = lower[is_equal], upper[is_equal]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[lower] = is_repeated[upper] = True
    return np.flatnonzero(is_repeated)
