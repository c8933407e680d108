"""Fuzzy line deduplication matches a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col

from taxonrisk.llm import queries
from taxonrisk.llm.dedup import simhash
from taxonrisk.llm.dedup.edits import edit_similar, build_segment_buckets
from taxonrisk.llm.dedup.lines import (
    build_candidate_buckets,
    distinct_lines,
    remove_fuzzy_lines,
)
from taxonrisk.runtime import Scratch
from tests.llm import support
from tests.support import make_df, to_tuples


def normalise_line(line: str) -> str:
    return " ".join(re.findall(r"(?:[^\W_]|̇)+", line.lower()))


def is_similar(a: str, b: str) -> bool:
    ascii_map = {char: chr(33 + i) for i, char in enumerate(set(a + b))}
    ascii_texts = ["".join(map(ascii_map.get, text)) for text in (a, b)]
    distance = duckdb.execute("SELECT levenshtein(?, ?)", ascii_texts).fetchall()[0][0]
    return 5 * distance <= max(len(a), len(b))


def could_be_similar(a: str, b: str) -> bool:
    """Prefilter a pair: each edit changes the length by at most one and removes at most two bigrams."""
    max_edits = max(len(a), len(b)) // 5
    if abs(len(a) - len(b)) > max_edits:
        return False
    return (Counter(pairwise(a)) - Counter(pairwise(b))).total() <= 2 * max_edits


def candidate_buckets(lines) -> dict[str, set[int]]:
    lines_df = make_df("row long, text string", enumerate(lines)).withColumn(
        "doc_id", col("row")
    )
    buckets = defaultdict(set)
    with Scratch(lines_df.sparkSession) as scratch:
        distinct_df = scratch.store(distinct_lines(lines_df))
        members_df = build_candidate_buckets(
            distinct_df, simhash.SimHash(), 0.8, scratch
        )
        for row, bucket in to_tuples(
            members_df.join(distinct_df, "node").select("row", "bucket")
        ):
            buckets[lines[row]].add(bucket)
    return buckets


def perturb_words(rng: random.Random, line: str) -> str:
    words = line.split()
    pos = rng.randrange(len(words))
    words[pos : pos + rng.randrange(2)] = support.random_words(rng, 1)
    return " ".join(words)


def add_typos(rng: random.Random, line: str, n_typos: int) -> str:
    """Apply ``n_typos`` random character substitutions, deletions or insertions, then normalise."""
    chars = list(line)
    for pos in rng.sample(range(len(line)), n_typos):
        letter = rng.choice("abcdefghijklmnopqrstuvwxyz".replace(chars[pos], ""))
        chars[pos] = rng.choice([letter, "", chars[pos] + letter])
    return normalise_line("".join(chars))


@pytest.mark.parametrize("crowded", [False, True])
def test_removal_matches_brute_force(monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(simhash, "CROWDED_MEMBERS", 0)
        monkeypatch.setattr(simhash, "PASS_BYTES", 100_000)
    rng = random.Random(21)
    pool = [support.random_text(rng, rng.randrange(1, 40)) for _ in range(40)] + [
        "",
        "-----",
        "Home!",
    ]
    for _ in range(160):
        line = rng.choice(pool[:40] + pool[43:])
        pool.append(
            rng.choice(
                [perturb_words(rng, line), line.upper(), " ".join(line.split()[::-1])]
            )
        )
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(8))) for _ in range(120)]
    documents = [
        *zip(rng.sample(range(5000), 120), texts),
        *support.make_edge_case_documents(rng),
    ]

    order = support.argsort_by_doc_id(documents)
    doc_lines = [[] if text is None else text.split("\n") for _, text in documents]
    distinct = list(
        dict.fromkeys(
            filter(None, (normalise_line(x) for i in order for x in doc_lines[i]))
        )
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(distinct), 2)
        if could_be_similar(a, b) and is_similar(a, b)
    ]
    groups = dict(zip(distinct, support.least_reachable(len(distinct), edges)))
    first_positions = {}

    def should_keep(line: str, position: tuple[int, int]) -> bool:
        key = normalise_line(line)
        return not key or first_positions.setdefault(groups[key], position) == position

    rows = support.collect_in_input_order(
        remove_fuzzy_lines(support.make_documents_df(documents)), documents
    )
    for i in order:
        kept_lines = [
            line for j, line in enumerate(doc_lines[i]) if should_keep(line, (i, j))
        ]
        assert rows[i].text == (documents[i][1] and "\n".join(kept_lines))
        assert (rows[i].n_lines, rows[i].n_removed) == (
            len(doc_lines[i]),
            len(doc_lines[i]) - len(kept_lines),
        )
    assert len(edges) > 20


def test_one_word_variants_share_buckets_and_unrelated_lines_do_not():
    rng = random.Random(22)
    lines = [support.random_text(rng, rng.randrange(12, 60)) for _ in range(300)]
    variants = [perturb_words(rng, line) for line in lines]
    buckets = candidate_buckets(lines + variants)
    assert (
        sum(bool(buckets[a] & buckets[b]) for a, b in zip(lines, variants)) > 0.93 * 300
    )
    assert not any(buckets[a] & buckets[b] for a, b in combinations(lines, 2))


def test_near_duplicates_sharing_multiple_blocks_get_one_bucket():
    rng = random.Random(30)
    lines = [support.random_text(rng, 60) for _ in range(50)]
    buckets = candidate_buckets(
        [f"{line} {suffix}" for line in lines for suffix in ("on", "off")]
    )
    assert all(buckets[f"{line} on"] == buckets[f"{line} off"] for line in lines)
    assert [len(bucket_ids) for bucket_ids in buckets.values()] == [1] * 100


def test_join_passes_smaller_than_a_section_produce_same_buckets(monkeypatch):
    rng = random.Random(31)
    lines = [
        support.random_text(rng, count) for count in (6, 14, 40) for _ in range(60)
    ]
    lines += [perturb_words(rng, line) for line in lines]
    expected = candidate_buckets(lines)
    original_flag = simhash.flag_probably_in
    key_counts = []

    def flag_spy(keys_df, *args):
        key_counts.append(keys_df.count())
        return original_flag(keys_df, *args)

    monkeypatch.setattr(simhash, "PASS_BYTES", 1)
    monkeypatch.setattr(simhash, "flag_probably_in", flag_spy)
    assert candidate_buckets(lines) == expected
    assert max(key_counts) < 0.8 * sum(key_counts) / simhash.SimHash().sections


def test_typo_recall_is_at_least_90_percent_at_every_length(sample_texts):
    rng = random.Random(27)
    words = normalise_line(" ".join(text for _, text in sample_texts)).split()
    cases = []
    for length in (12, 25, 40, 90, 200, 600):
        for _ in range(300):
            line = " ".join(rng.choices(words, k=length))[:length].strip()
            variant = add_typos(rng, line, rng.randint(1, length // 5))
            cases += [(length, f"{line}\n{variant}")] * is_similar(line, variant)
    documents = list(enumerate(text for _, text in cases))
    rows = support.collect_in_input_order(
        remove_fuzzy_lines(support.make_documents_df(documents)), documents
    )
    totals = Counter(length for length, _ in cases)
    detected = Counter(length for (length, _), row in zip(cases, rows) if row.n_removed)
    assert all(
        detected[length] >= 0.9 * count > 200 for length, count in totals.items()
    ), detected
    assert (detected[12], detected[25]) == (totals[12], totals[25])


def test_segment_buckets_cover_all_similar_short_lines_with_few_false_positives():
    rng = random.Random(28)
    unrelated = [
        " ".join(support.random_words(rng, 5))[: rng.randrange(12, 27)]
        for _ in range(4000)
    ]
    low_entropy = [
        "".join(rng.choices("ab𝐜", k=rng.randrange(4, 27))) for _ in range(1500)
    ]
    pairs = [
        (line, add_typos(rng, line, len(line) // 5 + i % 2))
        for i, line in enumerate(low_entropy)
    ]
    pairs += [(line, add_typos(rng, line, len(line) // 5)) for line in unrelated[:1000]]
    similar = [(a, b) for a, b in pairs if a != b and is_similar(a, b)]
    texts_df = make_df(
        "text string", zip({*unrelated, *(line for pair in similar for line in pair)})
    )
    indexed = defaultdict(set)
    probed = defaultdict(set)
    for bucket, line, is_indexed in to_tuples(
        build_segment_buckets(texts_df.selectExpr("*", "text node"), 0.8, 32)
    ):
        probed[line].add(bucket)
        indexed[line].update([bucket] * is_indexed)
    assert all(indexed[a] & probed[b] or indexed[b] & probed[a] for a, b in similar)
    index_counts = Counter(bucket for line in unrelated for bucket in indexed[line])
    n_candidates = (
        sum(index_counts[bucket] for line in unrelated for bucket in probed[line])
        - index_counts.total()
    )
    assert len(similar) > 900 and n_candidates < 2 * len(unrelated)


def test_removes_near_duplicates_of_very_long_and_repetitive_lines():
    rng = random.Random(29)
    long_line = support.random_text(rng, 60_000)
    typo_base = normalise_line(support.random_text(rng, 1500))
    pairs = [
        (long_line, perturb_words(rng, perturb_words(rng, long_line))),
        (typo_base, add_typos(rng, typo_base, 1000)),
    ]
    pairs.append(("ha " * 20_000 + "so", "ha " * 19_000 + "no"))
    documents = list(enumerate(map("\n".join, pairs)))
    rows = support.collect_in_input_order(
        remove_fuzzy_lines(support.make_documents_df(documents)), documents
    )
    assert [row.text == line for row, (line, _) in zip(rows, pairs)] == [True] * 3


def test_removes_lines_with_several_changed_words_and_short_lines_with_typos():
    rng = random.Random(25)
    pairs = []
    for _ in range(150):
        words = support.random_words(rng, rng.randrange(12, 60))
        variant = [
            support.random_words(rng, 1)[0] if i % 6 == 3 else word
            for i, word in enumerate(words)
        ]
        short_phrase = support.random_words(rng, rng.randrange(2, 5))
        misspelled = [f"{word[:-1]}x" for word in short_phrase]
        pairs += [
            (" ".join(words), " ".join(variant)),
            (" ".join(short_phrase), " ".join(misspelled)),
        ]
    documents = list(enumerate("\n".join(pair) for pair in pairs if is_similar(*pair)))
    rows = support.collect_in_input_order(
        remove_fuzzy_lines(support.make_documents_df(documents)), documents
    )
    assert [row.text for row in rows] == [text.split("\n")[0] for _, text in documents]
    assert len(documents) > 250


def test_edit_similarity_matches_full_levenshtein():
    rng = random.Random(23)
    pairs = []
    for _ in range(400):
        line = "".join(rng.choices("abé ", k=rng.randrange(1, 40)))
        variant = "".join(
            rng.choices(["", char, "é", f"{char}b"], [1, 14, 1, 1])[0] for char in line
        )
        pairs.append((f"x{line}", f"x{variant}"))
    similar = edit_similar(0.8, col("a"), col("b"))
    result_df = make_df("a string, b string", pairs).select("*", similar)
    assert all(is_match == is_similar(a, b) for a, b, is_match in result_df.collect())


def test_edit_similarity_is_exact_for_inserted_deleted_replaced_or_moved_spans():
    rng = random.Random(24)
    pairs = []
    for _ in range(600):
        words = support.random_words(rng, rng.randrange(5, 120))
        variant = list(words)
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(len(words))
            span_limit = len(words) // 5 + 1
            span = slice(start, start + rng.randrange(span_limit))
            removed, variant[span] = variant[span], support.random_words(
                rng, rng.randrange(span_limit)
            )
            variant += rng.choice([[], [], removed])
        pairs.append((" ".join(words), " ".join(variant)))
    similar = edit_similar(0.8, col("a"), col("b"))
    rows = make_df("a string, b string", pairs).select("*", similar).collect()
    assert all(is_match == is_similar(a, b) for a, b, is_match in rows)
    assert 100 < sum(is_match for *_, is_match in rows) < 500


def test_edit_similarity_is_exact_for_long_lines_at_threshold_in_any_script():
    # The lines and their edited variants are synthetic test data.
    rng = random.Random(32)
    pairs = []
    for alphabet in ("abcdefghijklmnop ", "абвгдежз ", "日本語文字列行間", "ab𝐜𝐝é "):
        for _ in range(12):
            line = "".join(rng.choices(alphabet, k=rng.randrange(170, 400)))
            for n_edits in (
                len(line) // divisor + extra for divisor in (5, 4) for extra in (0, 1)
            ):
                padding = "x" * (n_edits // 2)
                n_deleted = n_edits - n_edits // 2
                edited_chunks = (
                    line[pos : pos + 2] + "x" for pos in range(0, 3 * n_edits, 3)
                )
                variants = [
                    line[n_edits:],
                    line[:-n_edits],
                    "x" * n_edits + line,
                    line + "x" * n_edits,
                ]
                variants += [padding + line[:-n_deleted], line[n_deleted:] + padding]
                variants += [
                    "x" * n_edits + line[n_edits:],
                    line[:-n_edits] + "x" * n_edits,
                ]
                variants.append("".join(edited_chunks) + line[3 * n_edits :])
                pairs += [(line, variant) for variant in variants]
    match_exprs = (edit_similar(0.8, *map(col, columns)) for columns in ("ab", "ba"))
    rows = (
        make_df("a string, b string", pairs).select("*", array(*match_exprs)).collect()
    )
    assert all(matches == [is_similar(a, b)] * 2 for a, b, matches in rows)
    assert 400 < sum(matches[0] for *_, matches in rows) < len(rows) - 400


def test_rejects_clearly_dissimilar_long_lines_without_full_levenshtein(monkeypatch):
    rng = random.Random(33)
    original_call = call_function

    def stub_levenshtein_to_accept(name, *args):
        return args[2] + 1 if name == "levenshtein" else original_call(name, *args)

    passage, left, right = (
        " ".join(support.random_words(rng, count)) for count in (400, 200, 200)
    )
    pairs = [(left, right), ("ha " * 2000, "ho " * 2000)]
    pairs += [(passage + left, passage + right), (left + passage, right + passage)]
    monkeypatch.setattr(F, "call_function", stub_levenshtein_to_accept)
    similar = edit_similar(0.8, col("a"), col("b"))
    assert (
        to_tuples(make_df("a string, b string", pairs).select(similar))
        == [(False,)] * 4
    )


def test_ignores_case_punctuation_and_whitespace_in_any_script():
    lines = [
        "« Été,  à\tParis ! »",
        "été à paris",
        "Привет — МИР 2",
        " привет мир×2",
        "÷ ×",
        "÷ ×",
    ]
    (row,) = remove_fuzzy_lines(
        support.make_documents_df([(1, "\n".join(lines))])
    ).collect()
    assert row.text.split("\n") == [lines[0], lines[2], "÷ ×", "÷ ×"]


def test_handles_empty_input():
    assert (
        remove_fuzzy_lines(support.make_documents_df([])).select("n_removed").isEmpty()
    )


def test_query_removes_duplicates_and_keeps_most_distinct_lines(
    spark, sample_folder, sample_texts
):
    def extract_lines(texts) -> list[str]:
        return [
            key
            for text in texts
            for line in text.split("\n")
            if (key := normalise_line(line))
        ]

    kept_lines = extract_lines(
        row.text for row in queries.fuzzy_lines(spark, sample_folder).collect()
    )
    input_lines = set(extract_lines(text for _, text in sample_texts))
    assert set(kept_lines) < input_lines and len(kept_lines) == len(
        set(kept_lines)
    ) > 0.9 * len(input_lines)
