"""Edit-distance similarity for lines, and lossless candidate generation for short lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    call_function,
    col,
    concat_ws,
    contains,
    encode,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from taxonrisk.llm.core.expressions import let

_MILLION = 1_000_000

# Lookahead for the alignment's next match. Each unmatched word adds drift that widens the search,
# which stops once the drift exceeds the edit budget. These affect performance, not the result.
_LOOKAHEAD_WORDS = 4
_DRIFT_PER_WORD = 3

# Up to this line length, computing the edit distance directly is cheaper than aligning.
_ALIGNED_CHARS = 128

# Only try alignment if at least this fraction of a line's distinct words occurs in the other line.
_ALIGNED_WORD_SHARE = 0.25

# Shorter chunks match any line by chance; longer ones are too few to give a useful bound.
_CHUNK_CHARS = 3

# Approximate number of characters of unrelated text needed to use up one edit of the budget.
_CHARS_PER_EDIT = 1.4


def max_allowed_edits(min_similarity: float, max_length: Column) -> Column:
    """Return the maximum edit distance allowed for two lines, given the longer line's length."""
    scaled = max_length.cast("long") * round((1 - min_similarity) * _MILLION)
    return call_function("div", scaled, lit(_MILLION)).cast("int")


def build_segment_buckets(
    lines: DataFrame, min_similarity: float, max_length: int
) -> DataFrame:
    """Bucket the ``text`` of each ``node`` by length and segment (Li et al., 2011).

    A line that allows k edits is split into k + 1 segments, so any similar line of equal or shorter
    length contains one of them unchanged, at nearly the same position. Each line is indexed under
    its own segments (``host`` is true) and probes the buckets it could share with a line of up to
    ``max_length`` characters. There are no false negatives.
    """
    length = F.length("text")
    host_length = col("host_length")
    edits = col("edits")
    i = col("segment")

    def segment_start(index: Column) -> Column:
        return floor(index * host_length / (edits + 1)).cast("int")

    candidate_lengths = lines.select(
        "node", "text", explode(sequence(length, lit(max_length)))
    )
    candidate_lengths = candidate_lengths.toDF("node", "text", "host_length")
    with_edits = candidate_lengths.withColumn(
        "edits", max_allowed_edits(min_similarity, host_length)
    )
    length_filtered = with_edits.filter((edits > 0) & (host_length - length <= edits))
    segments = length_filtered.withColumn("segment", explode(sequence(lit(0), edits)))
    # At least one unchanged segment has no more edits than segments on each side of it.
    min_shift = greatest(-i, length - host_length - (edits - i))
    max_shift = least(i, length - host_length + (edits - i))
    shifted = segments.withColumn("shift", explode(sequence(min_shift, max_shift)))
    segment_text = substr(
        "text",
        segment_start(i) + col("shift") + 1,
        segment_start(i + 1) - segment_start(i),
    )
    return shifted.select(
        xxhash64(host_length, i, segment_text).alias("bucket"),
        "node",
        ((host_length == length) & (col("shift") == 0)).alias("host"),
    )


def edit_similar(min_similarity: float, a: Column, b: Column) -> Column:
    """Check whether two normalised lines have an edit similarity of at least ``min_similarity``.

    Levenshtein distance takes quadratic time, so most long pairs are decided by guaranteed bounds.
    Similar lines are accepted by an upper bound from word substitution or greedy word alignment.
    Lines with little word overlap skip the alignment, which would be slow and fail anyway. Most
    dissimilar lines are rejected by a lower bound from missing chunks or prefix/suffix distance.
    """

    def upper_bound_within_limit(params: Column) -> Column:
        args = params["a"], params["b"], params["most"]
        overlap = size(array_intersect(params["a"], params["b"]))
        has_enough_overlap = overlap >= _ALIGNED_WORD_SHARE * size(
            array_distinct(params["a"])
        )
        return _substitutions_within_limit(
            *args
        ) | has_enough_overlap & _alignment_within_limit(*args)

    max_edits = max_allowed_edits(min_similarity, greatest(F.length(a), F.length(b)))
    pair = struct(
        split(a, " ").alias("a"), split(b, " ").alias("b"), max_edits.alias("most")
    )
    passes_upper_bound = let(pair, upper_bound_within_limit)
    passes_lower_bounds = _chunks_within_limit(a, b, max_edits) & _ends_within_limit(
        a, b, max_edits
    )
    within_distance = call_function("levenshtein", a, b, max_edits) >= 0
    is_long = F.length(a) > _ALIGNED_CHARS
    return (
        is_long & passes_upper_bound
        | (~is_long | passes_lower_bounds) & within_distance
    )


def _chunks_within_limit(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether at most ``max_edits`` fixed-size chunks of ``a`` are missing from ``b``.

    Each edit changes at most one chunk, and the others shift only as far as the edits before and
    after them permit. Every pair within ``max_edits`` therefore passes this check.
    """

    def encode_fixed_width(text: Column) -> Column:
        # Two bytes per character makes slicing cheap. Treating all non-BMP characters as equal
        # cannot increase the distance.
        return encode(regexp_replace(text, r"[^\x00-\uFFFF]", "?"), "UTF-16LE")

    def missing_within_limit(params: Column) -> Column:
        def count_missing(n_missing: Column, offset: Column) -> Column:
            chunk = substring(params["a"], offset + 1, 2 * _CHUNK_CHARS)
            search_window = substring(
                params["b"], greatest(offset - params["back"], zero) + 1, params["span"]
            )
            return n_missing + (
                (n_missing <= params["most"]) & ~contains(search_window, chunk)
            ).cast("int")

        offsets = sequence(zero, F.length(params["a"]), lit(2 * _CHUNK_CHARS))
        return aggregate(offsets, zero, count_missing) <= params["most"]

    zero = lit(0)
    max_deletions = shiftright(max_edits + F.length(a) - F.length(b), 1)
    pair = struct(
        encode_fixed_width(a).alias("a"),
        encode_fixed_width(b).alias("b"),
        max_edits.alias("most"),
        (2 * max_deletions).alias("back"),
        (2 * (max_edits + _CHUNK_CHARS)).alias("span"),
    )
    return let(pair, missing_within_limit)


def _ends_within_limit(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether both the suffixes and the prefixes of two lines are within ``max_edits``.

    Trimming the same number of characters from the same end of two lines never increases their
    distance (Ukkonen, 1985), so every pair within ``max_edits`` overall passes this check.
    """
    trim_length = greatest(F.length(a), F.length(b)) - (
        _CHARS_PER_EDIT * max_edits
    ).cast("int")

    def within_limit(take_end: Callable[[Column, Column], Column]) -> Column:
        return (
            levenshtein(
                take_end(a, F.length(a) - trim_length),
                take_end(b, F.length(b) - trim_length),
            )
            <= max_edits
        )

    return within_limit(right) & within_limit(left)


def _substitutions_within_limit(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether replacing ``a`` with ``b`` word by word costs at most ``max_edits``."""

    def substitution_cost(old: Column, new: Column) -> Column:
        max_length = greatest(F.length(old), F.length(new))
        return (
            when(old == new, 0).when(old != new, max_length).otherwise(max_length + 1)
        )

    return (
        aggregate(zip_with(a, b, substitution_cost), lit(0), lambda acc, x: acc + x)
        <= max_edits
    )


def _alignment_within_limit(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether greedily aligning two word arrays costs at most ``max_edits`` character edits.

    Matching words advance both cursors; after a mismatch, alignment resumes where two consecutive
    words match. A gap costs the length of its longer side, or its exact edit distance if that
    length exceeds half the remaining budget. This is one valid way to edit ``a`` into ``b``, so its
    cost is an upper bound on the edit distance.
    """

    def make_state(i: Column, j: Column, cost: Column) -> Column:
        return struct(i.alias("i"), j.alias("j"), cost.alias("cost"))

    def join_words(words: Column, start: Column, end: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, end - start), lit(""))

    def cumulative_cost(state: Column, i: Column, j: Column) -> Column:
        def gap_cost(gap: Column) -> Column:
            max_length = greatest(F.length(gap[0]), F.length(gap[1]))
            # levenshtein returns -1 above the threshold; pmod maps that to max_edits + 1.
            distance = pmod(
                call_function("levenshtein", gap[0], gap[1], max_edits), max_edits + 2
            )
            return when(
                state["cost"] + 2 * max_length <= max_edits, max_length
            ).otherwise(distance)

        gap_texts = array(join_words(a, state["i"], i), join_words(b, state["j"], j))
        return state["cost"] + let(gap_texts, gap_cost)

    def drift(state: Column, i: Column) -> Column:
        return _DRIFT_PER_WORD * (i - state["i"])

    def within_budget(state: Column, i: Column) -> Column:
        return state["cost"] + drift(state, i) <= max_edits

    def step(state: Column, i: Column) -> Column:
        def can_resume_at(j: Column) -> Column:
            return (get(b, j) == a[i]) & get(b, j + 1).eqNullSafe(get(a, i + 1))

        def resume_at(j: Column) -> Column:
            return when(j.isNull(), state).otherwise(
                make_state(i + 1, j + 1, cumulative_cost(state, i, j))
            )

        is_aligned = (state["i"] == i) & (get(b, state["j"]) == a[i])
        lookahead = sequence(
            state["j"], state["j"] + _LOOKAHEAD_WORDS + drift(state, i)
        )
        return (
            when(is_aligned, make_state(i + 1, state["j"] + 1, state["cost"]))
            .when(
                within_budget(state, i),
                let(get(F.filter(lookahead, can_resume_at), 0), resume_at),
            )
            .otherwise(state)
        )

    def finish(state: Column) -> Column:
        return within_budget(state, size(a)) & (
            cumulative_cost(state, size(a), size(b)) <= max_edits
        )

    zero = lit(0)
    return aggregate(
        sequence(zero, size(a) - 1), make_state(zero, zero, zero), step, finish
    )
