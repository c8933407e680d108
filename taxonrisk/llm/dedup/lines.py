"""Fuzzy line deduplication with SimHash, using only built-in DataFrame functions.

1. Normalise lines and drop exact duplicates, so even a very frequent line becomes a single row.
2. Compute a SimHash for each distinct line and self-join on its blocks, a few at a time.
3. Bucket short lines by length and pigeonhole segments instead. This is exact, and avoids the skew
   of many short lines hashing to the same few blocks.
4. Verify candidates by edit similarity and keep the first line of each connected component.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from taxonrisk.llm.core import linking
from taxonrisk.llm.core.corpus import Corpus, document_sort_key
from taxonrisk.llm.core.expressions import let
from taxonrisk.llm.dedup.edits import (
    max_allowed_edits,
    edit_similar,
    build_segment_buckets,
)
from taxonrisk.llm.dedup.simhash import (
    SimHash,
    build_block_buckets,
    build_screening_bitmaps,
    passes_bitmap_screen,
)
from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.runtime import Scratch, materialize

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"

# Matches words and their trailing spaces. Listing the Latin-1 characters explicitly lets the regex
# engine scan most text with one bit test per character.
_LATIN_1_ALNUM = "".join(filter(str.isalnum, map(chr, range(256))))
_ALNUM_RUN_PATTERN = rf"(?:{_WORD_CHAR_PATTERN}[{_LATIN_1_ALNUM} ]*)++"

# Lines up to this length have too few n-grams to screen reliably, so sketches inline their text.
_MAX_INLINE_CHARS = 128


def remove_fuzzy_lines(
    docs: DataFrame, min_similarity: float = 0.8, simhash: SimHash = SimHash()
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are split on ``\\n`` and normalised to lowercase alphanumeric tokens joined by spaces. Two
    lines match if ``simhash`` makes them a candidate pair and their similarity (one minus edit
    distance divided by the longer length) is at least ``min_similarity``. Each connected component
    keeps only the earliest line of its smallest ``doc_id``, in its original form. There are no
    false positives, and no false negatives among short lines. Hashing can miss matches between
    longer lines, mainly when typos in most words put them close to ``min_similarity``.

    Lines without a letter or digit are always kept, and lines are compared in full, regardless of
    length. A null text stays null and has zero lines. A null ``doc_id`` sorts last, and ties, such
    as repeated rows, are broken by input order. Other columns pass through, and empty input
    produces empty output.
    """
    corpus = Corpus(docs)
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(distinct_lines(corpus.rows))
        members = build_candidate_buckets(lines, simhash, min_similarity, scratch)
        candidates = scratch.store(bloom_semi_join(lines, members, "node"))
        sketches = scratch.store(_build_sketches(candidates))
        candidate_texts = candidates.selectExpr("node", "normal AS content")
        similarity = linking.SimilarityMeasure(
            plausible=partial(_is_candidate_pair, min_similarity),
            content=lambda nodes: bloom_semi_join(candidate_texts, nodes, "node"),
            confirmed=partial(edit_similar, min_similarity),
        )
        clustered = sketches.join(
            linking.find_group_leaders(members, sketches, similarity, scratch), "node"
        )
        retained_by_row = lines.join(
            clustered.filter("leader != first"), "node", "left_anti"
        ).groupBy("row")
        retained_lines = materialize(
            retained_by_row.agg(collect_list("line").alias("staying"))
        )

    # The right side is narrow and unskewed. A hash join avoids sorting and spilling the texts.
    rows = corpus.rows.join(retained_lines.hint("shuffle_hash"), "row", "left")
    # Inlining a one-element array evaluates it once, however many columns or filters reference it.
    cleaned = inline(transform(array(split("text", "\n")), _join_retained_lines))
    counts = {
        name: coalesce(name, lit(0)).cast("long") for name in ("n_lines", "n_removed")
    }
    return corpus.restore(rows.select("*", cleaned), text=col("rest"), **counts)


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Return each distinct normalised line (``normal``) with a ``node`` id and first occurrence."""
    lines = rows.select(
        "row", "doc_id", posexplode(split("text", "\n")).alias("line", "raw")
    )
    # Putting the hash first in the grouping key lets lines sort with a single integer comparison.
    grouped_by_text = _with_normalized_text(lines).groupBy(xxhash64("normal"), "normal")
    deduplicated = grouped_by_text.agg(
        F.min(document_sort_key("line")).alias("first")
    ).select(
        monotonically_increasing_id().alias("node"),
        length("normal").alias("length"),
        *("normal", "first.doc_id", "first.row", "first.line"),
    )
    return deduplicated.filter("length > 0")


def build_candidate_buckets(
    lines: DataFrame, simhash: SimHash, min_similarity: float, scratch: Scratch
) -> DataFrame:
    """Assign the materialized :func:`distinct_lines` output to buckets of candidate matches."""
    short_lines = lines.filter(col("length") <= simhash.short_line).withColumnRenamed(
        "normal", "text"
    )
    segment_buckets = build_segment_buckets(
        short_lines, min_similarity, simhash.short_line
    )
    block_buckets = build_block_buckets(lines, simhash, min_similarity, scratch)
    all_buckets = block_buckets.withColumn("host", lit(True)).unionByName(
        linking.drop_singleton_buckets(segment_buckets, scratch)
    )
    members = scratch.store(
        all_buckets.groupBy("bucket", "node").agg(bool_or("host").alias("host"))
    )
    return linking.deduplicate_buckets(members, scratch)


def _with_normalized_text(lines: DataFrame) -> DataFrame:
    """Add ``normal``: the lowercased alphanumeric tokens of ``raw``, joined by single spaces."""
    alnum_text = array_join(
        regexp_extract_all(lower("raw"), lit(_ALNUM_RUN_PATTERN), 0), " "
    )
    spaced = col("spaced")
    single_spaced = when(
        spaced.contains("  "), regexp_replace(spaced, "  +", " ")
    ).otherwise(spaced)
    return lines.withColumn("spaced", alnum_text).withColumn(
        "normal", trim(single_spaced)
    )


def _build_sketches(lines: DataFrame) -> DataFrame:
    text = when(col("length") <= _MAX_INLINE_CHARS, col("normal")).alias("text")
    line_metadata = lines.select(
        "node", document_sort_key("line").alias("first"), "length", text
    )
    bitmaps = build_screening_bitmaps(lines)
    sketch = struct("length", "text", *bitmaps.drop("node").columns).alias("sketch")
    return line_metadata.join(bitmaps, "node", "left").select("node", "first", sketch)


def _is_candidate_pair(min_similarity: float, a: Column, b: Column) -> Column:
    """Prefilter a pair by length, then by edit distance if both texts are inlined, else by bitmap."""
    max_edits = max_allowed_edits(min_similarity, greatest(a["length"], b["length"]))
    is_similar = coalesce(
        call_function("levenshtein", a["text"], b["text"], max_edits) >= 0,
        passes_bitmap_screen(min_similarity, a, b),
    )
    return (F.abs(a["length"] - b["length"]) <= max_edits) & is_similar


def _join_retained_lines(lines: Column) -> Column:
    """Join the ``lines`` that are in ``staying`` or have no words into ``rest``, with line counts."""
    retained_indices = coalesce("staying", array())
    other_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), retained_indices
    )
    non_word_indices = F.filter(
        other_indices, lambda i: ~lower(lines[i]).rlike(_WORD_CHAR_PATTERN)
    )

    def build_result(indices: Column) -> Column:
        return struct(
            array_join(transform(indices, lambda i: lines[i]), "\n").alias("rest"),
            array_size(lines).alias("n_lines"),
            (array_size(lines) - array_size(indices)).alias("n_removed"),
        )

    return let(sort_array(concat(retained_indices, non_word_indices)), build_result)
