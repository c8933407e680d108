"""Per-text counts and per-line features, vectorized over batches of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxonrisk.llm.core import arrays

REPEAT_WINDOW_WORDS = 8

# Byte categories to count. A continuation byte is any byte after the first in a UTF-8 character.
_BYTE_KINDS = {
    "other": b"",
    "space": string.whitespace.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
}

# Punctuation that ends a sentence or a quotation, in several scripts.
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:;\"')…”’»。！？؟।")

# Boilerplate phrases from legal footers, consent banners and site navigation.
_LEGAL_NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright (\(c\) )?\d{4}|(licensed|released) under|privacy policy"
    r"|terms of (use|service)|uses? cookies|cookie (policy|settings)|enable javascript"
    r"|click here|read more|skip to content|subscribe to our|share this|powered by"
)


class TextMetrics(NamedTuple):
    """``counts`` holds per-text values. The other fields describe non-blank lines, grouped by text."""

    counts: dict[str, np.ndarray]
    line_offsets: np.ndarray
    line_numbers: np.ndarray
    line_chars: np.ndarray
    features: dict[str, np.ndarray]


def compute_text_metrics(texts: Sequence[bytes]) -> TextMetrics:
    """Compute counts and line features for UTF-8 texts. Every feature is between 0 and 1."""
    lines, line_numbers, is_duplicate, line_offsets = _extract_nonblank_lines(texts)
    hashes, word_offsets = arrays.hash_words(lines)
    n_words = np.diff(word_offsets)
    n_repeat_words = arrays.segment_sums(
        _repeated_word_mask(hashes, word_offsets[line_offsets]), word_offsets
    )
    repeats_prev_word = ~arrays.run_start_mask(hashes)
    repeats_prev_word[word_offsets[:-1]] = False
    byte_counts = _count_byte_kinds(lines)
    n_chars = (
        sum(byte_counts.values()) - byte_counts["space"] - byte_counts["continuation"]
    )

    line_counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": byte_counts["symbol"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": n_repeat_words,
    }
    features = {
        "bias": np.ones(len(lines)),
        "symbols": np.minimum(byte_counts["symbol"] / n_words, 1),
        "exclamations": np.minimum(byte_counts["exclamation"] / (n_words + 2), 1),
        "capitals": byte_counts["capital"] / (n_chars + 4),
        "digits": byte_counts["digit"] / n_chars,
        "stutter": arrays.segment_sums(repeats_prev_word, word_offsets) / n_words,
        "repeats": n_repeat_words / n_words,
        "duplicate": is_duplicate,
        "short": n_words < 4,
        "unfinished": ~np.array(
            [line.rstrip().endswith(_SENTENCE_ENDS) for line in lines], bool
        ),
        "notice": np.asarray(
            pc.match_substring_regex(
                pa.array(lines, pa.binary()), _LEGAL_NOTICE_PATTERN
            ),
            bool,
        ),
    }
    counts = {
        name: arrays.segment_sums(values, line_offsets)
        for name, values in line_counts.items()
    }
    return TextMetrics(counts, line_offsets, line_numbers, n_chars, features)


def _extract_nonblank_lines(
    texts: Sequence[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return non-blank lines, line numbers, within-text duplicate flags and per-text offsets."""
    lines = []
    line_numbers = []
    is_duplicate = []
    offsets = [0]
    for text in texts:
        first_seen: dict[bytes, int] = {}
        for line_number, line in enumerate(text.split(b"\n")):
            if line and not line.isspace():
                lines.append(line)
                line_numbers.append(line_number)
                is_duplicate.append(
                    first_seen.setdefault(line, line_number) < line_number
                )
        offsets.append(len(lines))
    return (
        lines,
        np.array(line_numbers, np.int32),
        np.array(is_duplicate, bool),
        np.array(offsets),
    )


def _count_byte_kinds(lines: Sequence[bytes]) -> dict[str, np.ndarray]:
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    shape = (len(lines), len(_BYTE_KINDS))
    flat_indices = np.repeat(
        np.arange(shape[0]) * shape[1], np.diff(arrays.compute_offsets(lines))
    )
    flat_indices += np.frombuffer(
        b"".join(lines).translate(byte_to_kind.tobytes()), np.uint8
    )
    counts = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
    return dict(zip(_BYTE_KINDS, counts.T))


def _repeated_word_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words in any n-gram of ``REPEAT_WINDOW_WORDS`` words that repeats within the same text."""
    starts = np.flatnonzero(arrays.full_window_mask(offsets, REPEAT_WINDOW_WORDS))
    text_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    ngram_hashes = arrays.hash_ngrams(hashes + text_indices, REPEAT_WINDOW_WORDS)[
        starts
    ]
    order = np.argsort(ngram_hashes)
    is_run_start = arrays.run_start_mask(ngram_hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    mask = np.zeros(len(hashes), bool)
    for word_offset in range(REPEAT_WINDOW_WORDS):
        mask[repeated_starts + word_offset] = True
    return mask
