"""Prune text windows that cannot be duplicates, without shuffling one row per window.

A window's anchor is its q-gram with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor, so a window whose anchor occurs once is unique.
Adjacent windows usually share an anchor, so each run of them is encoded as a single row.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from taxonrisk.llm.core import arrays
from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.runtime import Scratch

# Periodic text has the same anchor throughout, so split runs after roughly this many windows.
_MAX_RUN_LENGTH = 1024

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window belongs to exactly one run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def compute_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, gram: int
) -> AnchorRuns:
    """Compute the anchor runs for all texts.

    ``sightings`` is the number of positions at which a run's anchor was selected.
    """
    hashes = arrays.hash_ngrams(symbols, gram)
    ranks = (hashes * arrays.HASH_MULTIPLIER) & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in arrays.doubling_steps(window_size - gram + 1):
        ranks = np.minimum(ranks[:-step], ranks[step:])

    is_full_window = arrays.full_window_mask(offsets, window_size)[: len(ranks)]
    starts = np.flatnonzero(
        arrays.run_start_mask(ranks) | arrays.run_start_mask(is_full_window)
    )
    window_counts = np.diff(starts, append=len(ranks))[is_full_window[starts]]
    starts = starts[is_full_window[starts]]
    anchors = hashes[ranks[starts] & _LOW_32_BITS_MASK].view(np.int64)
    text_indices = arrays.segment_indices(starts, offsets)
    starts -= offsets[text_indices]

    is_run_start = (
        arrays.run_start_mask(anchors)
        | arrays.run_start_mask(text_indices)
        | arrays.run_start_mask(starts // _MAX_RUN_LENGTH)
    )
    run_starts = np.flatnonzero(is_run_start)
    boundaries = np.append(run_starts, len(starts))
    return AnchorRuns(
        text=text_indices[run_starts],
        start=starts[run_starts].astype(np.int32),
        windows=arrays.segment_sums(window_counts, boundaries).astype(np.int32),
        anchor=anchors[run_starts],
        sightings=np.diff(boundaries).astype(np.int32),
    )


def filter_recurring_anchors(
    runs: DataFrame, is_recurring: Column, scratch: Scratch
) -> DataFrame:
    """Keep the ``runs`` whose ``anchor`` satisfies the aggregate predicate ``is_recurring``."""
    runs = scratch.store(runs)
    anchors = runs.groupBy("anchor").agg(is_recurring.alias("recurs"))
    recurring = scratch.store(anchors.filter("recurs").select("anchor"))
    return bloom_semi_join(runs, recurring, "anchor").join(
        recurring, "anchor", "left_semi"
    )
