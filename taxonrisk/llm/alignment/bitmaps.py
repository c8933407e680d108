"""Compressed bitmaps over a block of documents, vectorized across keys.

Each key has several bitmaps, or bit planes. Plane 0 marks the documents that contain the key, and
plane k + 1 those where bit k of its occurrence count is set (O'Neil and Quass, 1997). Planes are
split into words of 16 documents. Only nonzero words are stored, each as a 32-bit cell:

    plane (5 bits) | word index (11 bits) | word (16 bits)

In memory, cells are 64 bits wide, with the key index in the upper 32 bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxonrisk.llm.core import arrays

BLOCK_BITS = 15
BLOCK_DOCUMENTS = 1 << BLOCK_BITS

_KEY_SHIFT, _PLANE_SHIFT, _WORD_SHIFT = 32, 27, 16

# Number of cells decoded to document indices per batch.
_DECODE_BATCH_CELLS = 1 << 16


def from_occurrences(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Build cells that encode the occurrence count of each (key, document) pair."""
    occurrences = keys.astype(np.int64) << BLOCK_BITS
    occurrences |= doc_indices
    occurrences.sort()
    offsets = arrays.run_boundaries(occurrences)
    key, doc_index = np.divmod(occurrences[offsets[:-1]], BLOCK_DOCUMENTS)
    base_cells = (
        key << _KEY_SHIFT | doc_index >> 4 << _WORD_SHIFT | 1 << (doc_index & 15)
    )
    plane_masks = np.diff(offsets) << 1 | 1
    planes = range(int(plane_masks.max(initial=1)).bit_length())
    cells = (
        base_cells[plane_masks >> plane & 1 > 0] | plane << _PLANE_SHIFT
        for plane in planes
    )
    return np.sort(np.concatenate(list(map(or_merged, cells))))


def or_merged(cells: np.ndarray) -> np.ndarray:
    """Sort and OR-merge bitmaps. Counts are preserved if their document sets are disjoint."""
    cells = np.sort(cells)
    return np.bitwise_or.reduceat(
        cells, arrays.run_boundaries(cells >> _WORD_SHIFT)[:-1]
    )


def counts(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return document and occurrence counts per key, using popcounts of the merged cells."""
    popcounts = np.bitwise_count(cells.astype(np.uint16)).astype(np.int64)
    plane = _plane_index(cells)
    offsets = arrays.run_boundaries(cells >> _KEY_SHIFT)
    return arrays.segment_sums(popcounts * (plane == 0), offsets), arrays.segment_sums(
        popcounts * _plane_weight(plane), offsets
    )


def weighted_sums(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the key weights over each document's occurrences, once per row of ``weights``."""
    totals = np.zeros((len(weights), BLOCK_DOCUMENTS), np.int64)
    cells = cells[_plane_index(cells) > 0]
    for start in range(0, len(cells), _DECODE_BATCH_CELLS):
        batch = cells[start : start + _DECODE_BATCH_CELLS]
        bits = np.unpackbits(batch.astype("<u2").view(np.uint8), bitorder="little")
        bit_positions = np.flatnonzero(bits.view(bool))
        cell_indices = bit_positions >> 4
        doc_indices = (batch >> _WORD_SHIFT << 4 & BLOCK_DOCUMENTS - 1)[
            cell_indices
        ] | bit_positions & 15
        for total, cell_weights in zip(
            totals, weights[:, batch >> _KEY_SHIFT] * _plane_weight(_plane_index(batch))
        ):
            np.add.at(total, doc_indices, cell_weights[cell_indices])
    return totals


def pack_cells(cells: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Serialize merged cells, returning the distinct keys and one binary value per key."""
    keys = cells >> _KEY_SHIFT
    offsets = arrays.run_boundaries(keys)
    buffers = [
        None,
        *map(pa.py_buffer, (4 * offsets.astype(np.int32), cells.astype("<u4"))),
    ]
    return keys[offsets[:-1]], pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    )


def unpack_cells(keys: np.ndarray, planes: pa.Array) -> np.ndarray:
    """Deserialize planes from :func:`pack_cells` into cells, given the key of each value."""
    cells = np.frombuffer(b"".join(planes.to_pylist()), "<u4")
    return (
        np.repeat(keys << _KEY_SHIFT, pc.binary_length(planes).to_numpy() // 4) | cells
    )


def _plane_index(cells: np.ndarray) -> np.ndarray:
    return cells >> _PLANE_SHIFT & 31


def _plane_weight(plane: np.ndarray) -> np.ndarray:
    """Return the number of occurrences represented by one set bit in ``plane``."""
    return 1 << plane >> 1
