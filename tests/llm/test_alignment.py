"""Test alignments and scores against a reference that encodes full texts and counts every link."""

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxonrisk.llm import queries
from taxonrisk.llm.alignment import bitmaps, links
from taxonrisk.llm.alignment.links import (
    COUNT_COLUMNS,
    SCORE_COLUMNS,
    align_tokenizers,
    parse_groups,
)
from taxonrisk.llm.alignment.tokens import Aligner, TokenizerPair
from tests.llm import support
from tests.support import assert_same_rows

# Whitespace variants, contractions, special tokens, and characters that split into byte tokens.
EDGE_CASE_CHARS = [
    *"   \n\t\r\x1c\0\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{MONGOLIAN VOWEL SEPARATOR}"
]
EDGE_CASE_CHARS += [
    "  ",
    "the",
    "tion",
    "'s",
    "'",
    "7",
    "...",
    "é",
    "à",
    "Привет",
    "你好",
    "😀",
    "�",
]
EDGE_CASE_CHARS += ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )


@cache
def aligner() -> Aligner:
    return Aligner(TokenizerPair.load())


def plain_alignment(text: str | None) -> tuple[tuple, str, list[tuple[int, int]]]:
    """Align a text byte by byte and return its counts, serialized groups and token links."""
    tokenizer_a, tokenizer_b = tokenizers()
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return (0, 0, 0, 0), "", []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    token_sizes = [list(map(len, tokens)) for tokens in (encoded.tokens, b_bytes)]
    byte_to_token = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in token_sizes
    )
    token_links = [
        (a_ids[i], b_ids[j]) for i, j in dict.fromkeys(zip(*byte_to_token, strict=True))
    ]
    shared_boundaries = set(accumulate(token_sizes[0])) & set(
        accumulate(token_sizes[1])
    )
    serialized_ids = (
        "".join(
            f"{i}{';' if end in shared_boundaries else ','}"
            for i, end in zip(ids, accumulate(sizes))
        )
        for ids, sizes in zip((a_ids, b_ids), token_sizes)
    )
    groups = ";".join(
        map(
            "|".join,
            zip(*(serialized[:-1].split(";") for serialized in serialized_ids)),
        )
    )
    return (
        (len(a_ids), len(b_ids), len(shared_boundaries), len(token_links)),
        groups,
        token_links,
    )


def reference_corpus_alignment(texts) -> tuple[list[tuple], list[tuple]]:
    alignments = list(map(plain_alignment, texts))
    n_links = Counter(pair for *_, token_links in alignments for pair in token_links)
    n_documents = Counter(
        pair for *_, token_links in alignments for pair in set(token_links)
    )
    max_links_by_b_id = {b_id: n for (_, b_id), n in reversed(n_links.most_common())}
    pair_scores = {
        p: (n == max_links_by_b_id[p[1]], n, n_documents[p] == 1)
        for p, n in n_links.items()
    }
    documents = [
        (
            *counts,
            *(sum(pair_scores[pair][k] for pair in token_links) for k in range(3)),
            groups,
        )
        for counts, groups, token_links in alignments
    ]
    return documents, [
        (*pair, n_documents[pair], n, pair_scores[pair][0])
        for pair, n in n_links.items()
    ]


def assert_matches_full_text_alignment(aligner: Aligner, texts) -> None:
    actual = aligner.align([text.encode() for text in texts])
    for i, text in enumerate(texts):
        token_links = [
            divmod(int(actual.pairs[link]), 1 << 32) for link in actual.links[i].as_py()
        ]
        counts = tuple(actual.counts[name][i] for name in COUNT_COLUMNS)
        assert (counts, actual.groups[i].as_py(), token_links) == plain_alignment(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_CHARS, "▁"]) | st.text(max_size=3)),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(fragments):
    assert aligner().by_word
    assert_matches_full_text_alignment(aligner(), list(map("".join, fragments)))


def test_falls_back_to_full_text_when_tokens_can_span_words():
    multiword_tokenizer = Tokenizer.from_str(tokenizers()[0].to_str())
    multiword_tokenizer.add_tokens(["quux zorb"])
    full_text_aligner = Aligner(
        TokenizerPair(
            multiword_tokenizer.to_str().encode(), TokenizerPair.load().piece_model
        )
    )
    assert not full_text_aligner.by_word
    assert_matches_full_text_alignment(full_text_aligner, ["two  words ", "", "é\n x"])
    assert "50257|" in full_text_aligner.align([b"a quux zorb"]).groups[0].as_py()


def test_invalid_utf8_produces_no_tokens():
    # The first input is deliberately invalid UTF-8.
    assert aligner().align([b"ok \xff", b"ok"]).counts["n_links"].tolist() == [0, 1]


def test_bitmap_merge_counts_and_weighted_sums_match_dense_matrix():
    rng = np.random.default_rng(32)
    keys = np.append(rng.integers(40, size=20_000), [40] * 70_000)
    doc_indices = np.append(
        rng.zipf(1.2, size=20_000) % bitmaps.BLOCK_DOCUMENTS, [32_767] * 70_000
    )
    dense = np.zeros((41, bitmaps.BLOCK_DOCUMENTS), np.int64)
    np.add.at(dense, (keys, doc_indices), 1)
    partition_masks = (doc_indices % 3 == i for i in range(3))
    partial_bitmaps = (
        bitmaps.from_occurrences(keys[mask], doc_indices[mask])
        for mask in partition_masks
    )
    cells = bitmaps.or_merged(
        np.concatenate(
            [bitmaps.unpack_cells(*bitmaps.pack_cells(p)) for p in partial_bitmaps]
        )
    )
    assert np.array_equal(
        bitmaps.counts(cells), [(dense > 0).sum(axis=1), dense.sum(axis=1)]
    )
    weights = rng.integers(1 << 45, size=(2, 41))
    assert np.array_equal(bitmaps.weighted_sums(cells, weights), weights @ dense)


def test_scores_and_pairs_match_reference(monkeypatch):
    monkeypatch.setattr(links, "PORTION_BYTES", 700)
    rng = random.Random(33)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(30))) for _ in range(200)
    ]
    texts += ["a▁b", "the " * 5000, *["one hot text"] * 100]
    documents = [*enumerate(texts), *support.make_edge_case_documents(rng)]
    alignment = align_tokenizers(
        support.make_documents_df(documents), TokenizerPair.load()
    )
    rows = support.collect_in_input_order(alignment.documents, documents)
    expected_rows, expected_pairs = reference_corpus_alignment(
        text for _, text in documents
    )
    assert [
        tuple(row[name] for name in (*COUNT_COLUMNS, *SCORE_COLUMNS, "groups"))
        for row in rows
    ] == expected_rows
    assert_same_rows(alignment.pairs, expected_pairs)

    parsed_df = alignment.documents.select("text", "n_b", parse_groups(col("groups")))
    for text, n_b, groups in parsed_df.filter("length(text) < 1000").collect():
        assert [i for group in groups for i in group.b_ids] == tokenizers()[1].encode(
            text
        )[:n_b]


def test_aligns_partition_spanning_multiple_blocks(spark):
    texts = [f"{i % 7} of {i % 11}" for i in range(77)]
    n_copies = bitmaps.BLOCK_DOCUMENTS // len(texts) + 20
    ids_df = spark.range(n_copies * len(texts), numPartitions=1)
    documents_df = ids_df.selectExpr(
        "id AS doc_id", "concat(id % 7, ' of ', id % 11) AS text"
    )
    aligned_df = align_tokenizers(documents_df, TokenizerPair.load()).documents
    single_copy_results = zip(texts, reference_corpus_alignment(texts)[0])
    expected = [
        (text, row[4], row[5] * n_copies, n_copies) for text, row in single_copy_results
    ]
    assert_same_rows(
        aligned_df.groupBy("text", "n_best", "count_sum").count(), expected
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(documents):
    alignment = align_tokenizers(
        support.make_documents_df(documents), TokenizerPair.load()
    )
    actual_df = alignment.documents.select(*COUNT_COLUMNS, *SCORE_COLUMNS, "groups")
    assert_same_rows(actual_df, [(0,) * 7 + ("",)] * len(documents))
    assert alignment.pairs.isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_folder, sample_texts):
    reference_results = zip(
        sample_texts, reference_corpus_alignment(text for _, text in sample_texts)[0]
    )
    expected = [
        (doc_id, *metrics, groups and sha256(groups.encode()).hexdigest(), n_unshared)
        for (doc_id, _), (*metrics, n_unshared, groups) in reference_results
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, sample_folder), expected)
