"""Contingency tables of term counts for pairs of groups, computed as one-hot matrix products.

Let X have a row per term and a column per group and level (distinct count), with a 1 where the term
has that count in that group. An entry of X'X is then the number of terms with a given pair of
counts in a given pair of groups. Most terms are rare and share a few levels, so these tables are
far smaller than the cross product of terms and pairs.

X'X is computed blockwise: each task multiplies the columns of two tiles of groups over one block of
terms. No task has to hold a large vocabulary, or a language with many sources, entirely in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

# Every sum in a block product is an integer no larger than this, so it is exact in float32.
BLOCK_TERMS = 4096

TILE_GROUPS = 32

# A block of terms is halved until its indicator matrices have no more columns than this.
MAX_COLUMNS = 1024

_CELL_KEYS = ("group", "level", "other", "other_level")


class _Indicators(NamedTuple):
    """Sparse one-hot matrix: each column's group and level, and each term's nonzero columns."""

    groups: np.ndarray
    levels: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, groups: range) -> "_Indicators":
        width = len(groups)
        columns, indices = np.unique(
            counts * width + np.arange(width), return_inverse=True
        )
        return cls(
            groups.start + columns % width,
            columns // width,
            indices.reshape(counts.shape),
        )

    def matrix(self) -> np.ndarray:
        matrix = np.zeros((len(self.ones), len(self.levels)), np.float32)
        np.put_along_axis(matrix, self.ones, 1, axis=1)
        return matrix


def build_contingency_tables(counts: DataFrame) -> DataFrame:
    """Count terms (``n_terms``) with ``level`` in ``group`` and ``other_level`` in ``other``.

    ``counts`` holds the positive ``count`` of each ``term_number`` in each ``group``. A group is
    compared with those from ``first_group`` to ``end_group`` (exclusive). Terms should be numbered
    by frequency, so that each block has few distinct levels.

    Each pair appears once, with the lower ID as ``group``. Its (0, 0) cell is omitted, since it
    holds exactly the terms not counted in any other cell.
    """
    first_group = col("first_group")
    end_group = col("end_group")
    own_tile = col("group") - (col("group") - first_group) % TILE_GROUPS
    replicated = counts.withColumn(
        "tile", explode(sequence(first_group, end_group - 1, lit(TILE_GROUPS)))
    )
    tiled_counts = replicated.select(
        floor(col("term_number") / BLOCK_TERMS).alias("block"),
        least(own_tile, "tile").alias("left"),
        greatest(own_tile, "tile").alias("right"),
        *("end_group", "term_number", "group", "count"),
    )
    schema = ", ".join(f"{name} long" for name in (*_CELL_KEYS, "n_terms"))
    products = tiled_counts.groupBy("block", "left", "right").applyInArrow(
        _multiply_tiles, schema
    )
    return products.groupBy(*_CELL_KEYS).agg(F.sum("n_terms").alias("n_terms"))


def _multiply_tiles(rows: pa.Table) -> pa.Table:
    terms, term_idx = np.unique(rows["term_number"].to_numpy(), return_inverse=True)
    group_ids = rows["group"].to_numpy()
    counts = rows["count"].to_numpy()
    tiles = []
    for start in (rows["left"][0].as_py(), rows["right"][0].as_py()):
        groups = range(start, min(start + TILE_GROUPS, rows["end_group"][0].as_py()))
        in_tile = (groups.start <= group_ids) & (group_ids < groups.stop)
        tile_counts = np.zeros((len(terms), len(groups)), np.int64)
        tile_counts[term_idx[in_tile], group_ids[in_tile] - start] = counts[in_tile]
        tiles.append((tile_counts, groups))
    return pa.table(
        list(np.hstack(list(_iter_tile_products(tiles)))), [*_CELL_KEYS, "n_terms"]
    )


def _iter_tile_products(tiles: list[tuple[np.ndarray, range]]) -> Iterator[np.ndarray]:
    """Yield contingency cells from ``left.T @ right`` for the two tiles' indicator matrices."""
    left, right = (_Indicators.of(*tile) for tile in tiles)
    middle = len(left.ones) // 2
    if middle and max(len(left.levels), len(right.levels)) > MAX_COLUMNS:
        for half in (slice(middle), slice(middle, None)):
            yield from _iter_tile_products(
                [(counts[half], groups) for counts, groups in tiles]
            )
        return
    product = left.matrix().T @ right.matrix()
    i, j = np.nonzero(product > 0)
    n_terms = product[i, j].astype(np.int64)
    cells = np.stack(
        [left.groups[i], left.levels[i], right.groups[j], right.levels[j], n_terms]
    )
    yield cells[:, (cells[0] < cells[2]) & (cells[1] + cells[3] > 0)]
