"""Encode texts with two tokenizers and align their tokens by byte offset.

Tokenization is by far the most expensive step. When neither tokenizer can merge across the space
before a word, texts are split into words so that each task encodes a common word only once.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxonrisk.functions.text import WHITESPACE
from taxonrisk.llm.core import arrays

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    {"word": pa.binary(), "a": _TOKEN_IDS_TYPE, "b": _TOKEN_IDS_TYPE}
)

# The tokenizers use about 1 KB per word, so keep batches small enough to fit in the CPU cache.
_BATCH_WORDS = 1024
_MAX_CACHE_BYTES = 24 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized models for tokenizer A (byte-level BPE) and tokenizer B (SentencePiece).

    They are shipped with the job, so executors do not need local copies.
    """

    byte_level: bytes = field(repr=False)
    piece_model: bytes = field(repr=False)

    @classmethod
    def load(
        cls,
        byte_level: str = "byte_bpe_50k.json",
        piece_model: str = "piece_bpe_32k.model",
        directory: str | None = None,
    ) -> "TokenizerPair":
        """Read both model files from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        model_dir = Path(directory or os.environ["TOKENIZER_DIR"])
        return cls(
            (model_dir / byte_level).read_bytes(),
            (model_dir / piece_model).read_bytes(),
        )


class AlignedBatch(NamedTuple):
    """The ``counts``, serialized ``groups`` and ``links`` for each text in a batch.

    A link is an index into ``pairs``, whose values pack an A id (high 32 bits) and a B id (low 32).
    """

    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: pa.ListArray
    pairs: np.ndarray


class Aligner:
    """Loads both tokenizers and aligns their output within a single task."""

    def __init__(self, tokenizer_pair: TokenizerPair):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(tokenizer_pair.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=tokenizer_pair.piece_model)
        pieces = self._b.id_to_piece(list(range(self._b.vocab_size())))
        self._spellings = (
            _decode_byte_level_vocab(self._a.get_vocab()),
            _decode_sentencepiece_vocab(pieces),
        )
        spans_words = re.search(
            f"[^{_SENTENCEPIECE_SPACE}\0]{_SENTENCEPIECE_SPACE}", "\0".join(pieces)
        )
        self.by_word = _splits_at_spaces(self._a) and not spans_words
        self._known = pa.RecordBatch.from_pylist([], _ENCODED_SCHEMA)

    def align(self, texts: Sequence[bytes]) -> AlignedBatch:
        """Align each text with a leading space. Empty texts and failed round trips get no tokens."""
        words, offsets = _split_into_words(texts, self.by_word)
        dict_encoded = words.dictionary_encode()
        word_indices, aligned_words = (
            dict_encoded.indices.to_numpy(),
            self._align_words(dict_encoded.dictionary),
        )
        is_lossless = (
            arrays.segment_sums(aligned_words.counts["n_a"][word_indices] == 0, offsets)
            == 0
        )
        word_indices = word_indices[np.repeat(is_lossless, np.diff(offsets))]
        offsets = np.append(0, np.cumsum(np.diff(offsets) * is_lossless))

        counts = {
            name: arrays.segment_sums(values[word_indices], offsets)
            for name, values in aligned_words.counts.items()
        }
        links = aligned_words.links.take(word_indices)
        return AlignedBatch(
            counts,
            _join_parts(aligned_words.groups.take(word_indices), offsets, ";"),
            pa.ListArray.from_arrays(links.offsets.take(offsets), links.values),
            aligned_words.pairs,
        )

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        """Encode each word to A and B ids, left empty unless both round-trip byte for byte."""
        decoded_words = [word.decode(errors="replace") for word in words.to_pylist()]
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                decoded_words, add_special_tokens=False
            )
        ]
        b_ids = self._b.encode([word[1:] for word in decoded_words], num_threads=1)
        id_arrays = [pa.array(ids, _TOKEN_IDS_TYPE) for ids in (a_ids, b_ids)]
        is_lossless = pc.and_(
            *(
                pc.equal(
                    _join_parts(token_bytes.take(ids.values), ids.offsets, b""), words
                )
                for ids, token_bytes in zip(id_arrays, self._spellings)
            )
        )
        valid_ids = (
            pc.if_else(is_lossless, ids, pa.scalar([], _TOKEN_IDS_TYPE))
            for ids in id_arrays
        )
        return pa.record_batch([words, *valid_ids], _ENCODED_SCHEMA)

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words with :meth:`_encode`, reusing cached ids from earlier chunks."""
        uncached = words.filter(pc.invert(pc.is_in(words, self._known["word"])))
        batches = (
            uncached[start : start + _BATCH_WORDS]
            for start in range(0, len(uncached), _BATCH_WORDS)
        )
        cache = pa.concat_batches([self._known, *map(self._encode, batches)])
        if cache.nbytes <= _MAX_CACHE_BYTES:
            self._known = cache
        return cache.take(pc.index_in(words, cache["word"]))

    def _align_words(self, words: pa.Array) -> AlignedBatch:
        """Align the words as one concatenated sequence, with a link per distinct token end offset."""
        _, a_ids, b_ids = self._recall(words).columns
        a_ends, b_ends = (
            np.cumsum(
                pc.binary_length(token_bytes).take(ids.values).to_numpy(),
                dtype=np.int64,
            )
            for ids, token_bytes in zip((a_ids, b_ids), self._spellings)
        )
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[arrays.run_start_mask(ends)]
        a_indices = np.searchsorted(a_ends, ends)
        b_indices = np.searchsorted(b_ends, ends)
        packed_pairs = (
            a_ids.values.to_numpy()[a_indices].astype(np.int64) << 32
            | b_ids.values.to_numpy()[b_indices]
        )
        pairs, links = np.unique(packed_pairs, return_inverse=True)

        is_group_end = a_ends[a_indices] == b_ends[b_indices]
        a_groups, b_groups = (
            _join_parts(
                ids.values.cast(pa.string()),
                np.append(0, indices[is_group_end] + 1),
                ",",
            )
            for ids, indices in ((a_ids, a_indices), (b_ids, b_indices))
        )
        groups = pc.binary_join_element_wise(a_groups, b_groups, "|")
        offsets = {
            "n_a": a_ids.offsets.to_numpy(),
            "n_b": b_ids.offsets.to_numpy(),
            "n_groups": np.searchsorted(a_indices[is_group_end], a_ids.offsets),
            "n_links": np.searchsorted(a_indices, a_ids.offsets),
        }
        return AlignedBatch(
            {name: np.diff(starts) for name, starts in offsets.items()},
            _join_parts(groups, offsets["n_groups"], ";"),
            pa.ListArray.from_arrays(offsets["n_links"], links.astype(np.int32)),
            pairs,
        )


def _join_parts(
    parts: pa.Array, offsets: Sequence[int], separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> pa.Array:
    """Return the bytes of each token id. Space and non-printable bytes are encoded from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    return pa.array(token_bytes, pa.binary())


def _decode_sentencepiece_vocab(pieces: Sequence[str]) -> pa.Array:
    def decode_piece(piece: str) -> bytes:
        if piece.startswith("<0x") and re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    return pa.array(map(decode_piece, pieces), pa.binary())


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether it only uses the standard byte-level regex, which splits before spaces."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        tokenizer.normalizer is None
        and (pre_tokenizer_config.get("type"), pre_tokenizer_config.get("use_regex"))
        == ("ByteLevel", True)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_into_words(
    texts: Sequence[bytes], by_word: bool
) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space and return their segments and per-text segment offsets.

    With ``by_word``, split before each space that neither follows whitespace nor ends the text.
    """
    prefixed_texts = [text and b" " + text for text in texts]
    data = b"".join(prefixed_texts)
    starts = arrays.compute_offsets(prefixed_texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word and data:
        is_whitespace_suffix = np.zeros((256, 256), bool)
        for *leading_bytes, last_byte in map(str.encode, WHITESPACE):
            is_whitespace_suffix[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True
        spaces = np.flatnonzero(byte_values == ord(" "))
        is_boundary[spaces] = ~is_whitespace_suffix[
            byte_values[spaces - 2], byte_values[spaces - 1]
        ]
        is_boundary[starts - 1] = False
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, starts)
