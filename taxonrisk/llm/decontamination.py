"""Detect benchmark contamination, including copies with different numbers, names and units.

Documents and benchmark items are normalised to templates: "Tom ran 5 miles" and "Ana ran 12 km"
both become "<name> ran <number> <unit>". Sliding windows of the templates are joined by hash. A
match with different slot values counts only if its names and units map one-to-one: a value repeated
in the item must be repeated in the document, and distinct values must stay distinct.

Names are detected by capitalisation alone, which may differ in a copy. Each text is therefore
tokenised twice: in its original case, and in lower case, where no names are detected.

This module uses only built-in DataFrame functions.
"""

import logging
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from taxonrisk.llm.core.corpus import IsolatedTable
from taxonrisk.llm.core.joins import skew_join
from taxonrisk.operators.joins import bloom_semi_join
from taxonrisk.runtime import Scratch, materialize

log = logging.getLogger(__name__)

# English numbers that are commonly spelled out, and the Chinese and Japanese numerals.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_MULTIPLIERS = "dozen hundred thousand million billion".split()
NUMBER_WORDS = ["zero", *_ONES, *_TEENS, *_TENS, *_MULTIPLIERS]
_CJK_NUMERALS = "〇零一二两三四五六七八九十百千万亿"

# Units of length, mass, volume, time, money and proportion. The first list takes a plural "s".
_PLURALIZABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram kilo ounce pound ton tonne lb
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
_OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz ml mph kph yen percent $ € £ ¥ %".split()
UNITS = [
    *_PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in _PLURALIZABLE_UNITS),
    *_OTHER_UNITS,
]

# Common sentence-initial English words, excluded from name detection even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given he her his how if in is it its later let next now of on she since so suppose
    that the their then there these they this to was we what when where which while who why with you
""".split()

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3005}-\x{3007}\x{3041}-\x{30FA}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
)
_LETTER_PATTERN = rf"[a-zA-Z[\p{{IsAlphabetic}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_WORD_PATTERN = rf"{_LETTER_PATTERN}++(?:\d++{_LETTER_PATTERN}*+)*+"
_DIGITS_PATTERN = r"\d++(?:[.,:/]\d++)*+"
_SPACED_TOKEN_PATTERN = rf"{_WORD_PATTERN}|{_DIGITS_PATTERN}|[\p{{Sc}}%]"


def _build_word_alternation(words: Iterable[str]) -> str:
    """Build a whole-word regex alternation, grouped by first letter to reduce backtracking."""
    by_initial = groupby(sorted(filter(str.isalpha, words)), key=lambda word: word[0])
    branches = (
        f"{initial}(?:{'|'.join(w[1:] for w in group)})"
        for initial, group in by_initial
    )
    return rf"(?i:{'|'.join(branches)})(?!{_LETTER_PATTERN}|\d)"


# Multi-word numbers and names, such as "two hundred and five" and "Mary Ann", fill a single slot.
_SEPARATOR_PATTERN = r"[\s-]++"
_SMALL_NUMBER_PATTERN = rf"{_build_word_alternation(_TENS)}(?:{_SEPARATOR_PATTERN}{_build_word_alternation(_ONES)})?+|{_build_word_alternation(['zero', *_ONES, *_TEENS])}"
_MULTIPLIER_PATTERN = rf"{_build_word_alternation(_MULTIPLIERS)}(?:{_SEPARATOR_PATTERN}(?i:and{_SEPARATOR_PATTERN})?+(?:{_SMALL_NUMBER_PATTERN}))?+"
_NUMBER_PATTERN = rf"(?:{_DIGITS_PATTERN}|{_SMALL_NUMBER_PATTERN}|{_MULTIPLIER_PATTERN})(?:{_SEPARATOR_PATTERN}{_MULTIPLIER_PATTERN})*+|[{_CJK_NUMERALS}]++"
_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!{_build_word_alternation([*SENTENCE_OPENERS, *UNITS, *NUMBER_WORDS])}){_WORD_PATTERN}"

# A single lookahead rejects most words before the number and unit patterns are tried.
_MEASURE_PATTERN = rf"(?=[^a-z]|{_build_word_alternation([*NUMBER_WORDS, *UNITS])})(?:{_NUMBER_PATTERN}|[\p{{Sc}}%]|{_build_word_alternation(UNITS)})"

# The only capture group matches tokens that are neither numbers nor units.
_TOKEN_PATTERN = rf"(?! )(?:{_MEASURE_PATTERN}|([a-z]++(?=[ ,.])|{_NAME_PATTERN}(?:[ -]{_NAME_PATTERN})++|{_WORD_PATTERN}|[{_UNSPACED_SCRIPT_RANGES}]))[ ,.]*+"

# Slots whose values must map one-to-one. Numbers are exempt because they often repeat by chance.
_BOUND_SLOTS = ("<name>", "<unit>")

# Shorter items are too generic as templates and must match verbatim.
_MIN_TEMPLATE_LENGTH = 5

MIN_ITEM_TOKENS = 4

_LEAKS_TYPE = "array<struct<item_id: long, n_tokens: int, coverage: double, reparameterised: boolean>>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the benchmark items found in each document.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Case, punctuation and spacing are ignored.
    An item has leaked if matches of ``window`` tokens cover at least ``min_tokens`` of its words,
    or all of a shorter item. In scripts without spaces, each character counts as one token and half
    a word. A slot-heavy window (mostly slots) counts if it aligns with a matching regular window of
    the same item, or if only its numbers differ and it is not mostly numbers. Each leak reports the
    matched word count, the fraction of the item covered, and whether any slot value changed.

    Null and empty texts are never flagged, and long texts are not truncated. Items that are null or
    shorter than ``min_item_tokens`` are skipped as too generic; their count is logged, and
    :func:`get_skipped_items` lists them. Duplicate items count once; duplicate documents and those
    with a null id are checked as usual. Other columns pass through, and either input may be empty.
    """
    if n_skipped := get_skipped_items(benchmark, min_item_tokens).count():
        log.warning(
            "%d benchmark items are too short to look for; see skipped_items", n_skipped
        )
    table = IsolatedTable(docs)
    rows = table.rows.withColumn(
        "document", struct("doc_id", xxhash64("text").alias("hash"))
    )
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.store(_build_item_windows(benchmark, window, min_item_tokens))
        widths = [row.width for row in index.select("width").distinct().collect()] or [
            window
        ]
        matches = _match_windows(
            rows.select("document", "text"), index, widths, scratch
        )
        leaks = materialize(
            _aggregate_leaks(_compute_alignment_coverage(matches), min_tokens)
        )
    return table.restore(
        rows.join(leaks, "document", "left"),
        contaminated=isnotnull("leaks"),
        leaks=coalesce("leaks", array().cast(_LEAKS_TYPE)),
    )


def get_skipped_items(
    benchmark: DataFrame, min_item_tokens: int = MIN_ITEM_TOKENS
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that :func:`mark_contamination` skips."""
    items = _with_item_size(benchmark)
    return items.filter(col("item_size") < 2 * min_item_tokens).select(
        "item_id", "text"
    )


def _count_half_words(text: Column) -> Column:
    n_spaced, n_unspaced = (
        regexp_count(text, lit(p))
        for p in (_SPACED_TOKEN_PATTERN, f"[{_UNSPACED_SCRIPT_RANGES}]")
    )
    return coalesce(2 * n_spaced + n_unspaced, lit(0))


def _with_item_size(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    return items.withColumn("item_size", _count_half_words(lower("text")))


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and a ``template`` array of the same length.

    Emits one row per distinct case variant (original and lowercase), indexed by ``reading``.
    """

    def to_template_token(raw_token: Column, token: Column) -> Column:
        return (
            when(token.rlike(f"^(?:{_NUMBER_PATTERN})$"), "<number>")
            .when(token.isin(UNITS) | token.rlike(r"^\p{Sc}"), "<unit>")
            .when(raw_token.rlike(f"^{_NAME_PATTERN}"), "<name>")
            .otherwise(token)
        )

    case_variants = posexplode(array_distinct(array("text", lower("text"))))
    exploded = df.select("*", case_variants.alias("reading", "read"))
    tokenized = exploded.withColumn(
        "written", regexp_extract_all("read", lit(_TOKEN_PATTERN), 0)
    )
    tokens = transform("written", lambda token: lower(rtrim(token, lit(" ,."))))
    normalized = tokenized.withColumn("tokens", tokens)
    templated = normalized.withColumn(
        "template", zip_with("written", "tokens", to_template_token)
    )
    return templated.drop("text", "read", "written")


def _prefilter_documents(
    texts: DataFrame, index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each ``document`` that matches an indexed window's words and slot positions.

    The join key, ``outline``, hashes an n-gram with its slots masked. It is built with regexes over
    whole texts, which is much cheaper than templating. The n-grams are one token shorter than a
    window, so only every second position needs checking.
    """
    masked_template = transform(
        "template", lambda token: regexp_replace(token, "^<.*", "")
    )
    index_hashes = (
        xxhash64(F.slice(masked_template, start, col("width") - 1)) for start in (1, 2)
    )
    index_keys = index.select(explode(array(*index_hashes)).alias("outline"))

    words = array_join(regexp_extract_all("text", lit(_TOKEN_PATTERN), 1), "\n")
    tokenized = texts.select("document", explode(array(words)).alias("listed"))
    name_variants = array(
        regexp_replace("listed", rf"(?<![^\n]){_NAME_PATTERN}[^\n]*+", ""),
        expr(r"replace(replace(listed, ' ', '\n'), '-', '\n')"),
    )
    exploded = tokenized.select("document", explode(name_variants).alias("read"))
    with_positions = exploded.select(
        "document", split(lower("read"), "\n").alias("words")
    ).selectExpr("*", "explode(sequence(0, size(words) - 1, 2)) AS position")
    ngram = [get("words", col("position") + i) for i in range(max(widths))]
    hashes = [xxhash64(*ngram[: width - 1]) for width in widths]
    join_key = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    keyed = with_positions.withColumn("outline", join_key)
    candidates = (
        bloom_semi_join(keyed, index_keys, "outline")
        .select("document", "outline")
        .distinct()
    )
    return candidates.join(index_keys, "outline", "left_semi").select("document")


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("position") + 1, col("width"))


def _explode_windows(templated: DataFrame) -> DataFrame:
    """Emit one row per window of ``width`` tokens, with its ``position`` and ``shape`` hash."""
    last_position = greatest(size("template") - col("width"), lit(0))
    windows = templated.withColumn("position", explode(sequence(lit(0), last_position)))
    return windows.withColumn("shape", xxhash64("width", _slice_window("template")))


def _trim_and_hash_windows(windows: DataFrame) -> DataFrame:
    """Slice the arrays to each window and add ``wording``, a hash of the tokens that must match."""
    trimmed = windows.withColumns(
        {"template": _slice_window("template"), "tokens": _slice_window("tokens")}
    )
    width = col("width")
    n_slots = size(F.filter("template", lambda token: token.startswith("<")))
    slot_heavy = (2 * n_slots > width) | (width < _MIN_TEMPLATE_LENGTH)
    numbers_masked = expr(
        "zip_with(template, tokens, (slot, x) -> IF(slot = '<number>', '', x))"
    )
    non_numeric = array_remove(numbers_masked, "")
    is_specific = (2 * size(non_numeric) >= width) & (
        size(array_distinct(non_numeric)) > 2
    )
    required_tokens = (
        when(~slot_heavy, col("template"))
        .when(is_specific & (width >= _MIN_TEMPLATE_LENGTH), numbers_masked)
        .otherwise(col("tokens"))
    )
    return trimmed.withColumns(
        {"slot_heavy": slot_heavy, "wording": xxhash64("shape", required_tokens)}
    )


def _build_item_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Build the windows for each case variant of each benchmark item.

    ``span`` is measured in half words, so it is consistent across both variants.
    """
    eligible_items = _with_item_size(benchmark).filter(
        col("item_size") >= 2 * min_item_tokens
    )
    item = struct("item_id", xxhash64("text").alias("hash"), "item_size").alias("item")
    templated = with_template(eligible_items.select(item, "text")).withColumns(
        {"width": least(size("tokens"), lit(window)), "read": struct("item", "reading")}
    )
    windows = _trim_and_hash_windows(
        _explode_windows(templated.drop("item", "reading"))
    )
    first_token_size = _count_half_words(get("tokens", 0))
    start = (
        F.sum(first_token_size).over(Window.partitionBy("read").orderBy("position"))
        - first_token_size
    )
    end = start + _count_half_words(array_join("tokens", " ")) - 1
    return windows.withColumn("span", array(start, end).cast("array<int>"))


def _match_windows(
    texts: DataFrame, index: DataFrame, widths: Sequence[int], scratch: Scratch
) -> DataFrame:
    """Join document windows to ``index``, adding the alignment ``offset`` and ``found`` tokens.

    Bloom filters prune nearly all documents, and then nearly all windows, before any shuffle.
    """
    texts = bloom_semi_join(
        texts, scratch.store(_prefilter_documents(texts, index, widths)), "document"
    )
    windows = _explode_windows(
        with_template(texts).withColumn("width", explode(lit(list(widths))))
    )
    candidates = _trim_and_hash_windows(
        bloom_semi_join(windows, index, "shape")
    ).selectExpr(
        *("document", "reading", "shape", "wording", "slot_heavy"),
        *("position AS found_at", "tokens AS found"),
    )
    candidates = scratch.store(candidates)
    matches = skew_join(
        candidates.drop("shape", "slot_heavy"), index, "wording", by=["document"]
    )
    matches = matches.selectExpr(
        "*", "found_at - position AS offset", "false AS extends"
    )
    return matches.unionByName(_extend_matches(matches, candidates, index, scratch))


def _extend_matches(
    matches: DataFrame, candidates: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find slot-heavy windows whose template matches at the same offset as a regular match.

    The join key includes the position, since any two sequences of numbers share a template.
    """
    anchors = matches.filter("NOT slot_heavy").select(
        "document", "reading", "read", "offset"
    )
    anchors = scratch.store(anchors.distinct())
    expected = skew_join(anchors, index.filter("slot_heavy"), "read", by=["document"])
    expected = expected.selectExpr(
        "*", "position + offset AS found_at", "true AS extends"
    )
    observed = candidates.filter("slot_heavy").drop("wording", "slot_heavy")
    return expected.join(observed, ["document", "reading", "found_at", "shape"])


def _compute_alignment_coverage(matches: DataFrame) -> DataFrame:
    """Compute the item's half-word positions ``covered`` by each item-document alignment.

    If slot values do not map one-to-one, extended matches are excluded. If they still do not, only
    verbatim matches count. Names may be compared in full or by their last word, since a name can
    follow a title or another capitalised word.
    """

    def normalize_slot_value(slot: Column, token: Column) -> Column:
        return when(slot == "<unit>", rtrim(token, lit("s"))).otherwise(token)

    def format_binding(entry: Column) -> Column:
        return concat_ws(
            "=",
            *(
                normalize_slot_value(entry["template"], entry[side])
                for side in ("tokens", "found")
            ),
        )

    def count_distinct(pairs: Column, side: int) -> Column:
        values = transform(pairs, lambda pair: substring_index(pair, "=", side))
        return size(array_distinct(values))

    def is_one_to_one(pairs: Column) -> Column:
        return least(
            count_distinct(pairs, 1), count_distinct(pairs, -1)
        ) == count_distinct(pairs, 2)

    def is_consistent(bindings_col: str) -> Column:
        last_words = transform(
            bindings_col, lambda pair: regexp_replace(pair, "[^= ]++ ", "")
        )
        return is_one_to_one(col(bindings_col)) | is_one_to_one(last_words)

    aligned = arrays_zip("template", "tokens", "found")
    slots = F.filter(aligned, lambda entry: entry["template"].isin(*_BOUND_SLOTS))
    bindings = transform(slots, format_binding)
    verbatim_span = when(col("tokens") == col("found"), col("span"))
    is_direct_match = ~col("extends")
    alignments = matches.groupBy("document", "reading", "read", "offset").agg(
        collect_set("span").alias("extended"),
        collect_set(when(is_direct_match, col("span"))).alias("matched"),
        collect_set(verbatim_span).alias("verbatim"),
        array_distinct(flatten(collect_set(bindings))).alias("extended_bindings"),
        array_distinct(flatten(collect_set(when(is_direct_match, bindings)))).alias(
            "bindings"
        ),
    )
    accepted_spans = (
        when(is_consistent("extended_bindings"), col("extended"))
        .when(is_consistent("bindings"), col("matched"))
        .otherwise(col("verbatim"))
    )
    positions = transform("counted", lambda span: sequence(span[0], span[1]))
    return alignments.withColumn("counted", accepted_spans).withColumns(
        {
            "covered": sort_array(array_distinct(flatten(positions))),
            "reparameterised": size("counted") > size("verbatim"),
        }
    )


def _aggregate_leaks(alignments: DataFrame, min_tokens: int) -> DataFrame:
    items = alignments.groupBy("document", "read.item").agg(
        size(array_distinct(flatten(collect_set("covered")))).alias("size"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    leaked = items.filter(col("size") >= least("item.item_size", lit(2 * min_tokens)))
    with_metrics = leaked.selectExpr(
        "*", "size >> 1 AS n_tokens", "size / item.item_size AS coverage"
    )
    leak = struct("item.item_id", "n_tokens", "coverage", "reparameterised")
    return with_metrics.groupBy("document").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )
