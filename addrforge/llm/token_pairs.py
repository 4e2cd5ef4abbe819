"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

In both, no token spans a non-whitespace character and the space that follows it. Texts are
therefore split into segments at these spaces, and each distinct segment is encoded once per batch.
Tokenizer A concatenates plain Latin words and encodes them in a single ``tiktoken`` call, which
produces the same ids much faster.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from addrforge.llm.batches import RaggedArray, lengths_to_offsets

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

_SEGMENTS_PER_CALL = 4096
_CROSSES_SEGMENT_BOUNDARY = re.compile(rb"[^\s\x80-\xbf] ")
# A byte-level vocabulary maps these bytes to themselves and the rest, in order, to U+0100 onward.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# The pattern a byte-level tokenizer uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 for visible characters up to U+023F, whose categories are stable across Unicode versions.
_LATIN = r"(?:[!-~]|[\xC3-\xC8][\x80-\xBF])"
_PLAIN_SEGMENT_PATTERN = rf"^ (?:\n*{_LATIN}){{1,64}}$"


@dataclass(frozen=True)
class TokenizerBackend:
    """A tokenizer's id-to-bytes table and its batch tokenization function.

    ``tokenize_plain`` is an optional fast path for concatenated plain segments.
    """

    token_bytes: pa.Array
    tokenize: Callable[[list[str]], Sequence[Sequence[int]]]
    tokenize_plain: Callable[[str], np.ndarray] | None = None

    @property
    def widths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, segments: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each segment's token ids and whether they decode back to the original bytes."""
        ids = (
            self._one_by_one(segments)
            if self.tokenize_plain is None
            else self._mixed(segments)
        )
        is_lossless = pc.equal(ids.spelt_with(self.token_bytes), segments)
        return ids, is_lossless.to_numpy(zero_copy_only=False)

    def _mixed(self, segments: pa.Array) -> RaggedArray:
        is_plain = np.asarray(
            pc.match_substring_regex(segments, _PLAIN_SEGMENT_PATTERN)
        )
        data = RaggedArray.of_bytes(segments)
        plain = data.where(np.repeat(is_plain, data.lengths))
        other_rows = np.flatnonzero(~is_plain)
        ids = self.tokenize_plain(plain.values.tobytes().decode()).astype(np.int32)
        offsets = np.searchsorted(lengths_to_offsets(self.widths[ids]), plain.offsets)
        return RaggedArray(ids, offsets).replace(
            other_rows, self._one_by_one(segments.take(other_rows))
        )

    def _one_by_one(self, segments: pa.Array) -> RaggedArray:
        values, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            chunk = segments[start : start + _SEGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            id_lists = self.tokenize(
                [segment.decode(errors="replace") for segment in chunk]
            )
            values.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths.extend(map(len, id_lists))
        return RaggedArray(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, so that only the driver needs access to the files."""

    byte_definition: str
    piece_model: bytes

    @staticmethod
    def read(
        byte_path: str | None = None, piece_path: str | None = None
    ) -> TokenizerPair:
        """Read both tokenizer files, defaulting to those in the ``TOKENIZER_DIR`` directory."""
        byte_file = Path(byte_path or Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
        piece_file = Path(
            piece_path or Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)
        )
        return TokenizerPair(byte_file.read_text("utf-8"), piece_file.read_bytes())

    def load(self) -> tuple[TokenizerBackend, TokenizerBackend]:
        """Load the byte-level BPE and SentencePiece backends."""
        return _load_byte_bpe_backend(
            self.byte_definition
        ), _load_sentencepiece_backend(self.piece_model)


def _is_standard_bpe(definition: dict) -> bool:
    """Check for default byte-level pre-tokenization, no normalizer and merges in token id order."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    vocab = definition["model"]["vocab"]
    merged_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in definition["model"]["merges"]
    ]
    is_default = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_default and not definition["normalizer"] and merged_ids == sorted(merged_ids)
    )


def _load_byte_bpe_backend(definition: str) -> TokenizerBackend:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    to_latin = dict(enumerate(non_printable, 256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [token.translate(to_latin).encode("latin-1") for token in tokens]

    def tokenize(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    backend = _build_validated_backend(token_bytes, tokenize)
    if not _is_standard_bpe(json.loads(definition)):
        return backend
    ranks = {token: token_id for token_id, token in enumerate(token_bytes)}
    fast_encoder = tiktoken.Encoding(
        "own", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return replace(backend, tokenize_plain=fast_encoder.encode_to_numpy)


def _load_sentencepiece_backend(model: bytes) -> TokenizerBackend:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace("▁", " ").encode()

    def tokenize(texts: list[str]) -> list[list[int]]:
        # Strip the leading space because SentencePiece adds its own.
        return processor.encode([text[1:] for text in texts], num_threads=1)

    return _build_validated_backend(
        [id_to_bytes(i) for i in range(len(processor))], tokenize
    )


def _build_validated_backend(
    token_bytes: list[bytes], tokenize: Callable
) -> TokenizerBackend:
    if any(map(_CROSSES_SEGMENT_BOUNDARY.search, token_bytes)):
        raise ValueError("tokenizers whose tokens span several words are not supported")
    return TokenizerBackend(pa.array(token_bytes, pa.large_binary()), tokenize)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct segments and each text's segment indices, after adding a prefix space."""
    raw = RaggedArray.of_bytes(texts)
    is_nonempty = raw.lengths > 0
    data = np.insert(raw.values, raw.offsets[:-1][is_nonempty], 32)
    offsets = raw.offsets + lengths_to_offsets(is_nonempty)
    spaces = np.flatnonzero(data == 32)
    # The ranges U+0021 to U+007E and U+00C0 to U+07FF contain no whitespace.
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    follows_visible = (prev_byte - np.uint8(0x21) < 0x5E) | (
        lead_byte - np.uint8(0xC3) < 0x1D
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[follows_visible]] = True
    is_boundary[offsets[1:][is_nonempty] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = RaggedArray(data, boundaries).to_binary().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


@dataclass(frozen=True)
class EncodedTexts:
    """Segment indices per text (``numbers``) and token ids per segment (``a`` and ``b``)."""

    numbers: RaggedArray
    a: RaggedArray
    b: RaggedArray

    @staticmethod
    def of(
        texts: pa.Array, backends: tuple[TokenizerBackend, TokenizerBackend]
    ) -> EncodedTexts:
        """Encode the texts. A text that fails to round-trip in either tokenizer gets no tokens."""
        segments, indices = _split_segments(texts)
        (a, a_lossless), (b, b_lossless) = (
            backend.encode(segments) for backend in backends
        )
        failure_counts = indices.where(
            ~(a_lossless & b_lossless)[indices.values]
        ).lengths
        return EncodedTexts(
            indices.where(np.repeat(failure_counts == 0, indices.lengths)), a, b
        )

    def ids(self, rows: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
        """Return the token ids from tokenizers A and B for the given rows."""
        segment_indices = self.numbers.take(rows)
        return self.a.expand(segment_indices), self.b.expand(segment_indices)
