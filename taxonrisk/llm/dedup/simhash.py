"""SimHash fingerprints of lines over character n-grams, and a self-join on fingerprint blocks.

Each SimHash bit is a majority vote over n-gram hashes (Charikar, 2002). Fingerprints with fewer
differences than blocks must match exactly on at least one block, so blocks serve as join keys
(Manku, Jain and Das Sarma, 2007).

If every n-gram contributed to every block, a few typos would flip bits in all of them. Each block
is therefore computed from just the three n-grams in one short window, and is unchanged as long as
no edit falls in that window. Windows are sampled by content, so selection is consistent across the
lines that contain them. Each section of a line has its own key table at each scale.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    when,
)

from taxonrisk.llm.dedup.edits import max_allowed_edits
from taxonrisk.operators.joins import flag_probably_in
from taxonrisk.operators.schema import stack
from taxonrisk.runtime import Scratch, estimate_input_bytes


class Scale(NamedTuple):
    """Window ``width`` and approximate number of ``blocks`` for lines of up to ``longest``
    characters. Short lines need narrow windows so that some remain free of edits."""

    longest: int
    width: int
    blocks: int


class KeyTable(NamedTuple):
    """One ``section`` at one scale, for lines of ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: int
    width: int
    blocks: int
    section: int


@dataclass(frozen=True)
class SimHash:
    """Fingerprint configuration. Lines of up to ``short_line`` characters are too short to hash.

    More blocks improve recall for lines with many typos. Wider windows produce fewer false
    positive candidates to filter out in a very large corpus.
    """

    short_line: int = 32
    scales: Sequence[Scale] = (
        Scale(64, 8, 48),
        Scale(150, 10, 40),
        Scale(2**31 - 1, 13, 32),
    )
    sections: int = 8


# Each third of a line has a screening bitmap of four 64-bit words. About ``_SCREEN_GRAMS`` n-grams
# of width ``_SCREEN_WIDTH`` are sampled per line, and each sets one bit.
_SCREEN_COLUMNS_BY_THIRD = [
    [f"screen_{4 * third + word}" for word in range(4)] for third in range(3)
]
_SCREEN_GRAMS = 360
_SCREEN_WIDTH = 6

# Number of characters compared on each side of the window to filter lines that share a block.
_CONTEXT_SIZE = 16

# Key tables are joined one at a time, unless the input has fewer bytes per section than this. It
# does not affect the result.
PASS_BYTES = 8 << 20

# Approximate size at which a bucket counts as hot, estimated from one in ``_SAMPLING`` positions.
CROWDED_MEMBERS = 2048
_SAMPLING = 61


def build_screening_bitmaps(lines: DataFrame) -> DataFrame:
    """Build per-``node`` bitmaps that separate similar lines from lines that only share a phrase.

    Highly repetitive lines have too few distinct n-grams to screen and are excluded.
    """
    encoded = lines.selectExpr(
        "node", f"{_fixed_width_bytes_sql('normal')} AS units"
    ).withColumn(
        "n_grams", expr(f"greatest((length(units) >> 1) - {_SCREEN_WIDTH - 1}, 1)")
    )
    ngrams = encoded.selectExpr("*", "explode(sequence(0, n_grams - 1)) AS at")
    hashed = ngrams.withColumn("hash", expr(_ngram_hash_sql("at", _SCREEN_WIDTH)))
    bits = hashed.filter(_is_sampled_sql("hash", _SCREEN_GRAMS, "n_grams")).selectExpr(
        "node",
        "3L * at DIV n_grams * 4 + (hash >> 6 & 3) AS word",
        "1L << int(hash & 63) AS bit",
    )
    word_aggs = (
        f"bit_or(IF(word = {i}, bit, 0L)) AS {name}"
        for i, name in enumerate(chain(*_SCREEN_COLUMNS_BY_THIRD))
    )
    load_factors = {
        f"load_{i}": _estimate_load_factor(map(col, names))
        for i, names in enumerate(_SCREEN_COLUMNS_BY_THIRD)
    }
    bitmaps = bits.groupBy("node").agg(*map(expr, word_aggs)).withColumns(load_factors)
    return bitmaps.filter(least(*load_factors) > 1 / 16)


def passes_bitmap_screen(min_similarity: float, a: Column, b: Column) -> Column:
    """Check that n-gram overlap across all thirds of two lines is consistent with scattered edits.

    ``a`` and ``b`` are structs with the columns from :func:`build_screening_bitmaps`. A line
    without bitmaps always passes.
    """

    def estimate_overlap(i: int) -> Column:
        union_load = _estimate_load_factor(
            a[name].bitwiseOR(b[name]) for name in _SCREEN_COLUMNS_BY_THIRD[i]
        )
        return 2 - 2 * union_load / (a[f"load_{i}"] + b[f"load_{i}"])

    # Use the harmonic mean so that other thirds cannot compensate for one with almost no overlap.
    mean_overlap = 3 / sum(
        1 / greatest(estimate_overlap(i), lit(0.001)) for i in range(3)
    )
    has_bitmaps = a["load_0"].isNotNull() & b["load_0"].isNotNull()
    return ~has_bitmaps | (mean_overlap >= 0.7 * min_similarity**_SCREEN_WIDTH)


def _estimate_load_factor(words: Iterable[Column]) -> Column:
    """Estimate the number of n-grams per bit in a bitmap, correcting for hash collisions."""
    return -log(1 - sum(map(bit_count, words)) / 256)


def build_key_tables(simhash: SimHash, min_similarity: float) -> list[KeyTable]:
    """Build one key table per scale and section, covering all lengths that can match at that scale."""
    length_bounds = [simhash.short_line, *(scale.longest for scale in simhash.scales)]
    return [
        KeyTable(
            max(math.floor(min_similarity * (prev_longest + 1)), scale.width),
            *scale,
            section,
        )
        for prev_longest, scale in zip(length_bounds, simhash.scales)
        for section in range(simhash.sections)
    ]


def blocks(
    lines: DataFrame, simhash: SimHash, tables: Sequence[KeyTable], step: str = "1"
) -> DataFrame:
    """Compute the blocks for the given key ``tables``, with the SQL expression ``step`` as stride.

    ``lines`` must have ``node``, ``normal`` and ``length`` columns. Each output row has the line's
    ``node`` and ``length``, the block's ``bucket``, its position in the line (``place``) and the
    context ``before`` and ``after`` its window.
    """
    sections = _explode_sections(lines, simhash, tables)
    sections = sections.selectExpr(
        "*", f"least(first, {_CONTEXT_SIZE}) AS lead"
    ).selectExpr(
        "*",
        f"substr(padded, first - lead + 1, lead + reach + width + {_CONTEXT_SIZE}) AS text",
    )
    encoded = sections.selectExpr("*", f"{_fixed_width_bytes_sql('text')} AS units")
    start = f"lead + int(pmod(xxhash64(node, section), {step}))"
    end = "least(lead + reach, (length(units) >> 1) - width)"
    positions = f"IF({start} <= {end}, sequence({start}, {end}, {step}), NULL)"
    windows = encoded.selectExpr("*", f"explode({positions}) AS at")

    # Always include the first and last windows, since a repetitive line might have none sampled.
    is_boundary = "first - lead + at IN (0, n_places - 1)"
    is_sampled = _is_sampled_sql(_ngram_hash_sql("at", "width"), "blocks", "n_places")
    x, y, z = (_ngram_hash_sql(f"at + {shift}", "width - 2") for shift in range(3))
    hashed = windows.filter(f"{is_boundary} OR {is_sampled}").selectExpr(
        "*", f"{x} x", f"{y} y", f"{z} z"
    )
    return hashed.selectExpr(
        "xxhash64(x & y | x & z | y & z, section) AS bucket",
        "node",
        "length",
        "first - lead + at AS place",
        f"substr(text, greatest(at - {_CONTEXT_SIZE}, 0) + 1, least(at, {_CONTEXT_SIZE})) AS before",
        f"substr(text, at + width + 1, {_CONTEXT_SIZE}) AS after",
    )


def _explode_sections(
    lines: DataFrame, simhash: SimHash, tables: Sequence[KeyTable]
) -> DataFrame:
    """Return a row per line and applicable table, for positions ``first`` to ``first + reach``."""
    table_structs = (f"struct({', '.join(map(str, table))})" for table in tables)
    exploded = lines.selectExpr(
        "node",
        "length",
        "normal",
        f"inline(array({', '.join(table_structs)})) AS ({', '.join(KeyTable._fields)})",
    )
    sections = exploded.filter("length BETWEEN shortest AND longest").selectExpr(
        "*", "' ' || normal || ' ' AS padded", "length + 3L - width AS n_places"
    )
    # Sections overlap slightly because insertions and deletions shift later positions.
    margin = "(1 + n_places DIV 200)"
    first = f"greatest(n_places * section DIV {simhash.sections} - {margin}, 0)"
    last = f"least(n_places * (section + 1) DIV {simhash.sections} + {margin}, n_places) - 1"
    return sections.selectExpr(
        "*", f"int({first}) AS first", f"int({last} - {first}) AS reach"
    )


def _fixed_width_bytes_sql(text: str) -> str:
    """Return SQL encoding ``text`` in two-byte units, so n-grams can be sliced without a scan."""
    return f"encode({text}, 'UTF-16BE')"


def _ngram_hash_sql(position: str, width: int | str) -> str:
    return f"xxhash64(substring(units, 2 * ({position}) + 1, 2 * ({width})))"


def _is_sampled_sql(hash_sql: str, sample_size: int | str, population_size: str) -> str:
    return f"({hash_sql} >>> 33) * {population_size} < shiftleft(bigint({sample_size}), 31)"


def build_block_buckets(
    lines: DataFrame, simhash: SimHash, min_similarity: float, scratch: Scratch
) -> DataFrame:
    """Return ``bucket`` and ``node`` for each block of the materialized ``lines`` that has a match.

    Key tables are joined in small batches to bound the shuffle size. The semi join stops at the
    first match, so pairs are never enumerated. Hot buckets bypass this filter and keep all their
    members, which avoids task skew and can only add matches.
    """
    tables = build_key_tables(simhash, min_similarity)
    # Sample short lines whole and long lines by position, as one long line can create a hot bucket.
    is_long = f"length > {CROWDED_MEMBERS}"
    sample = lines.filter(f"{is_long} OR xxhash64(node) % {_SAMPLING} = 0")
    sample = blocks(sample, simhash, tables, f"IF({is_long}, {_SAMPLING}, 1)")
    bucket_sizes = sample.groupBy("bucket").count()
    hot_buckets = scratch.store(
        bucket_sizes.filter(col("count") * _SAMPLING > CROWDED_MEMBERS)
    )

    results = []
    for table_batch in _passes(lines, simhash, tables):
        keys = flag_probably_in(
            blocks(lines, simhash, table_batch), hot_buckets, "bucket", "crowded"
        )
        # Salt hot buckets with the node id, so each member joins only with itself.
        keys = keys.withColumn("seat", expr("IF(crowded, node, -1)")).drop("crowded")
        build_side = keys.alias("b").hint("shuffle_hash")
        matched = keys.alias("a").join(
            build_side, _is_candidate_match(min_similarity), "left_semi"
        )
        results.append(scratch.store(matched.select("bucket", "node")))
    return stack(results)


def _passes(
    lines: DataFrame, simhash: SimHash, tables: Sequence[KeyTable]
) -> list[list[KeyTable]]:
    """Batch ``tables`` into join passes, each about the size of the largest table on big inputs."""
    target_passes = estimate_input_bytes(lines) // PASS_BYTES + 1
    if target_passes == 1:
        return [list(tables)]
    expected_blocks = expr("sum((reach + 1) * least(blocks / n_places, 1))")
    counts = (
        _explode_sections(lines, simhash, tables)
        .groupBy(*KeyTable._fields)
        .agg(expected_blocks)
        .collect()
    )
    sizes = dict.fromkeys(tables, 0.0) | {
        KeyTable(*table): size for *table, size in counts
    }
    pass_capacity = max(*sizes.values(), sum(sizes.values()) / target_passes)
    passes: list[list[KeyTable]] = []
    # Tables with the same width and section share buckets, so they must be in the same pass.
    group_key = attrgetter("width", "section")
    for _, group in groupby(sorted(tables, key=group_key, reverse=True), group_key):
        group = list(group)
        if not passes or sum(map(sizes.get, passes[-1] + group)) > pass_capacity:
            passes.append([])
        passes[-1] += group
    return passes


def _is_candidate_match(min_similarity: float) -> Column:
    """Build the join condition: two lines can align at a shared block and have similar context.

    The context on each side may have slightly over twice the edit rate allowed for the whole line.
    """

    def is_context_similar(side: str) -> Column:
        a, b = col(f"a.{side}"), col(f"b.{side}")
        max_edits = (
            max_allowed_edits(min_similarity, 2 * greatest(length(a), length(b))) + 1
        )
        return (a == b) | (call_function("levenshtein", a, b, max_edits) >= 0)

    shift = col("a.place") - col("b.place")
    max_length = greatest("a.length", "b.length")
    min_edits = F.abs(shift) + F.abs(col("a.length") - col("b.length") - shift)
    can_align = expr("a.node != b.node") & (
        min_edits <= max_allowed_edits(min_similarity, max_length)
    )
    is_match = when(
        can_align, is_context_similar("after") & is_context_similar("before")
    ).otherwise(col("a.seat") >= 0)
    return expr("a.bucket = b.bucket AND a.seat = b.seat") & is_match
