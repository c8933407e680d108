"""Exact order statistics and quantile bins without sorting a whole group in one task.

Values are range-partitioned into *slices* of roughly equal size. Per-slice row counts identify the
slice containing a target position, and only that slice is sorted.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
)

from taxonrisk.operators.joins import fits_broadcast
from taxonrisk.runtime import materialize, get_parallelism, create_small_df

SLICE_COL = "_slice"
_SLICES_PER_TASK = 8

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_COUNTER_BITS = 33

Slicer = Callable[[DataFrame], DataFrame]


def slice_count(df: DataFrame) -> int:
    """Return a slice count that keeps each slice to a small fraction of one task's workload."""
    return _SLICES_PER_TASK * get_parallelism(df.sparkSession)


def fit_slicer(df: DataFrame, value_col: str) -> Slicer:
    """Return a transform that adds :data:`SLICE_COL`, an index non-decreasing in ``value_col``.

    Boundaries are approximate quantiles, so slices stay balanced for skewed distributions. They
    only partition the work and do not affect results.
    """
    n_slices = slice_count(df)
    quantiles = df.approxQuantile(
        value_col, [i / n_slices for i in range(1, n_slices)], 0.5 / n_slices
    )
    splits = sorted({float("-inf"), 0.0, float("inf"), *quantiles})
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol=SLICE_COL)

    def assign_slices(input_df: DataFrame) -> DataFrame:
        # Adding 0 normalizes -0.0 to 0.0; the bucketizer would otherwise place it below 0.0.
        return bucketizer.transform(
            input_df.withColumn("_value", col(value_col) + 0)
        ).drop("_value")

    return assign_slices


def _slice_bounds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the position range ``[start, end)`` and group size ``n`` for each group and slice."""
    sizes = df.groupBy(*by, SLICE_COL).count()
    if by:
        window = Window.partitionBy(*by)
        end = F.sum("count").over(window.orderBy(SLICE_COL))
        n = F.sum("count").over(window)
        bounds = sizes.withColumns({"end": end, "n": n})
    else:
        slice_sizes = sorted(sizes.collect())
        ends = list(accumulate(size for _, size in slice_sizes))
        rows = [
            (float(slice_id), size, end, ends[-1])
            for (slice_id, size), end in zip(slice_sizes, ends)
        ]
        schema = f"{SLICE_COL} double, count long, end long, n long"
        bounds = create_small_df(df.sparkSession, rows, schema)
    return bounds.withColumn("start", col("end") - col("count")).drop("count")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based global row number ordered by ``order_by``.

    Only the size of each sorted partition is collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _COUNTER_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _COUNTER_BITS)
    )


def order_statistics(
    df: DataFrame,
    value_col: str,
    positions_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the requested positions in each group's ascending sort order.

    ``positions_fn`` maps a group's row count to a short array of 0-based positions. The result has
    ``by``, ``n`` (the row count), ``position`` and ``value``.

    The table of target slices has at most one row per group and position, so it is always
    broadcast when ungrouped. With groups it is materialized, and broadcast only if small enough.
    Otherwise values are aggregated before the join, so any number of ties collapses to one row.
    """
    df = df.transform(fit_slicer(df, value_col))
    slice_keys = [*by, SLICE_COL]

    def filter_to_range(positions: Column, start: Column, end: Column) -> Column:
        return F.filter(
            positions, lambda position: (position >= start) & (position < end)
        )

    target_positions = filter_to_range(
        array_distinct(positions_fn(col("n"))), col("start"), col("end")
    )
    target_slices = _slice_bounds(df, by).select(
        *slice_keys, "n", "start", target_positions.alias("wanted")
    )
    target_slices = target_slices.filter(F.size("wanted") > 0)
    if by:
        target_slices = materialize(target_slices)
    values = df.select(*slice_keys, value_col)
    if not by or fits_broadcast(target_slices):
        counts = (
            values.join(broadcast(target_slices), slice_keys)
            .groupBy(*target_slices.columns, value_col)
            .count()
        )
    else:
        counts = values.groupBy(*values.columns).count().join(target_slices, slice_keys)

    end_position = col("start") + F.sum("count").over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    matched_positions = filter_to_range(
        col("wanted"), col("end") - col("count"), col("end")
    )
    return counts.withColumn("end", end_position).select(
        *by,
        "n",
        explode(matched_positions).alias("position"),
        col(value_col).alias("value"),
    )


def quantile_edges_by_group(
    df: DataFrame, value_col: str, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n`` and distinct exact quantile ``edges`` of each non-empty group.

    Edge k, from 0 to ``n_bins``, is linearly interpolated at position k(n-1)/n_bins. Positions use
    an integer quotient and remainder, so rounding cannot move an edge off an exact data value.
    ``df`` is scanned three times, and ``value_col`` must not contain nulls or NaNs.
    """

    def map_edges(n: Column, edge_fn: Callable[[Column, Column], Column]) -> Column:
        def apply_to_edge(k: Column) -> Column:
            return edge_fn(
                call_function("div", k * (n - 1), lit(n_bins)), k * (n - 1) % n_bins
            )

        return transform(sequence(lit(0), lit(n_bins)), apply_to_edge)

    def get_adjacent_positions(n: Column) -> Column:
        return flatten(
            map_edges(n, lambda lower_pos, _: array(lower_pos, lower_pos + 1))
        )

    def interpolate(lower_pos: Column, remainder: Column) -> Column:
        low = try_element_at("found", lower_pos)
        high = try_element_at("found", lower_pos + 1)
        interpolated = low + (high - low) * (remainder / n_bins)
        return when((remainder == 0) | (low == high), low).otherwise(interpolated)

    return (
        order_statistics(df, value_col, get_adjacent_positions, by)
        .groupBy(*by, "n")
        .agg(map_from_entries(collect_list(struct("position", "value"))).alias("found"))
        .select(
            *by, "n", array_distinct(map_edges(col("n"), interpolate)).alias("edges")
        )
    )


def exact_bin_edges(df: DataFrame, value_col: str, n_bins: int) -> list[float]:
    """Return the distinct edges of ``n_bins`` equal-frequency bins, or ``[]`` for empty input."""
    rows = quantile_edges_by_group(df, value_col, n_bins).collect()
    return rows[0].edges if rows else []


def approx_bin_edges(
    df: DataFrame, value_col: str, n_bins: int, rank_error: float
) -> list[float]:
    """Approximate :func:`exact_bin_edges` in one pass.

    Inner edges have a relative rank error of at most ``rank_error``.
    """
    return sorted(
        set(
            df.approxQuantile(
                value_col, [k / n_bins for k in range(n_bins + 1)], rank_error
            )
        )
    )


def bin_number(value: Column, edges: Column) -> Column:
    """Return the 0-based index of the bin whose edges satisfy ``low < value <= high``.

    The lowest edge is included in bin 0. A single edge defines no bins and returns null.
    """
    edges_below = F.size(F.filter(edges, lambda edge: edge < value))
    return when(F.size(edges) > 1, greatest(edges_below - 1, lit(0)))
