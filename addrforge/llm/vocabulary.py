"""Pre-tokenization and merge rules loaded from a word-level BPE tokenizer file."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from addrforge.errors import RejectedInputError
from addrforge.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    split_on_whitespace,
)

# Words up to this many bytes use the vectorized merge; longer ones are each merged with a heap.
SHORT_WORD_BYTES = 48
_NO_RANK = 1 << 30

# A word is an English contraction, a run of letters, a single numeral, or a run of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Plain text goes no higher than Latin Extended-A, so it is NFC and stable across Unicode versions.
# It also excludes apostrophes, non-ASCII whitespace and the dotted capital I.
_NON_PLAIN_PATTERN = r"[^\x00-\x{17F}]|['\x{85}\x{A0}\x{130}]"
# The category of each plain character: letter (L), numeral (N) or other symbol (S).
_UNICODE_CATEGORIES = np.array(
    [unicodedata.category(chr(code))[0] for code in range(0x180)]
)
_UNICODE_CATEGORIES[~np.isin(_UNICODE_CATEGORIES, ["L", "N"])] = "S"


def read_definition(path: str) -> dict:
    """Read a tokenizer file, requiring a lowercasing byte-level BPE with an end-of-word suffix."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    steps = [
        *(definition["normalizer"] or {}).get("normalizers", []),
        *(definition["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    if (
        [step["type"] for step in steps]
        != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        or steps[3]["pattern"] != {"Regex": _WORD_PATTERN}
        or not definition["model"].get("end_of_word_suffix")
        or definition["decoder"]
    ):
        raise RejectedInputError(f"{path} is not a BPE tokenizer with word ends")
    return definition


def _split_plain_words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split plain segments by character category, returning the words and per-segment counts."""
    data = RaggedArray.of_bytes(pc.utf8_lower(segments))
    codes = data.values.astype(np.uint16)
    is_continuation = (data.values & 0xC0) == 0x80
    trail = np.flatnonzero(is_continuation)
    codes[trail - 1] = codes[trail] = (codes[trail - 1] & 0x1F) << 6 | codes[
        trail
    ] & 0x3F
    categories = _UNICODE_CATEGORIES[codes]
    is_boundary = np.append((categories == "N") & ~is_continuation, True)
    is_boundary[run_starts(categories)] = is_boundary[data.offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data.values))
    )
    return words, np.diff(np.searchsorted(offsets, data.offsets))


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts into words. A special token is always a separate word, wherever it occurs."""

    specials: Mapping[str, int]

    @staticmethod
    def of(definition: dict) -> WordSplitter:
        """Build a splitter from a tokenizer definition."""
        return WordSplitter(
            {token["content"]: token["id"] for token in definition["added_tokens"]}
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray, RaggedArray]:
        """Return the distinct words, word indices per segment, and segment indices per text.

        Words never span whitespace, so each distinct whitespace-delimited segment is split once.
        """
        segments, segments_by_text = split_on_whitespace(texts)
        non_plain_pattern = "|".join(
            [_NON_PLAIN_PATTERN, *map(regex.escape, self.specials)]
        )
        is_non_plain = pc.match_substring_regex(segments, non_plain_pattern)
        plain_words, counts = _split_plain_words(pc.if_else(is_non_plain, "", segments))
        non_plain_words = self._unusual_words(segments.filter(is_non_plain).to_pylist())

        encoded = pa.concat_arrays(
            [plain_words, non_plain_words.values]
        ).dictionary_encode()
        plain_indices, non_plain_indices = np.split(
            encoded.indices.to_numpy(), [len(plain_words)]
        )
        words_by_segment = RaggedArray(
            plain_indices, lengths_to_offsets(counts)
        ).replace(
            pc.indices_nonzero(is_non_plain).to_numpy(),
            RaggedArray(non_plain_indices, non_plain_words.offsets.to_numpy()),
        )
        return encoded.dictionary, words_by_segment, segments_by_text

    def _unusual_words(self, segments: Sequence[str]) -> pa.ListArray:
        """Split non-plain segments into words using the ``tokenizers`` library's Unicode tables."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_re = regex.compile(
            "(" + "|".join([*map(regex.escape, longest_first), "\n"]) + ")"
        )

        def split_words(part: str) -> list[str]:
            if part in self.specials:
                return [part]
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]

        words = [
            [w for part in special_re.split(s) for w in split_words(part)]
            for s in segments
        ]
        return pa.array(words, pa.list_(pa.string()))


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable ones unchanged, the rest from U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_codes)) for byte in range(256)
    ]


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules. Within a word, the lowest-rank pair merges first, leftmost on ties."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @staticmethod
    def of(definition: dict) -> MergeRules:
        """Build the merge rules from a tokenizer definition."""
        model = definition["model"]
        vocab = model["vocab"]
        characters = _bytes_to_unicode()
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(pairs)
        return MergeRules(
            np.array([vocab[character] for character in characters], np.int32),
            np.array(
                [vocab[c + model["end_of_word_suffix"]] for c in characters], np.int32
            ),
            pairs[ranks],
            ranks,
            np.array([vocab[left + right] for left, right in merges], np.int32),
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply the merges to each word's bytes and return its token ids."""
        symbols = RaggedArray(self.byte_ids[words.values], words.offsets)
        last_pos = words.offsets[1:] - 1
        symbols.values[last_pos] = self.last_byte_ids[words.values[last_pos]]
        is_short = words.lengths <= SHORT_WORD_BYTES
        merged = self._merge_side_by_side(
            symbols.where(np.repeat(is_short, words.lengths))
        )
        if is_short.all():
            return merged
        ranks = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))
        long_rows = np.flatnonzero(~is_short)
        ids = [self._merge_by_heap(symbols[row].tolist(), ranks) for row in long_rows]
        return merged.replace(
            long_rows, RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))
        )

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the within-word pair at each position, or ``_NO_RANK``."""
        next_pos = np.minimum(pos + 1, len(symbols) - 1)
        pairs = symbols[pos].astype(np.int64) << 32 | symbols[next_pos]
        idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        can_merge = (
            (self.pairs[idx] == pairs)
            & (word_ids[pos] == word_ids[next_pos])
            & (pos < next_pos)
        )
        return np.where(can_merge, self.pair_ranks[idx], _NO_RANK)

    def _merge_side_by_side(self, words: RaggedArray) -> RaggedArray:
        """Merge words in vectorized passes, each applying one merge to every unfinished word."""
        symbols, word_ids = words.values, words.owners
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = run_starts(word_ids)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            can_merge = best >> 32 < _NO_RANK
            is_active = np.repeat(can_merge, np.diff(starts, append=len(word_ids)))
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])
            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged_ids[ranks[pos]]
            ranks[pos] = ranks[pos - 1] = -1
            is_active[pos + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(symbols, word_ids, stale)
        return RaggedArray.grouped(
            np.concatenate(done_symbols), np.concatenate(done_word_ids), len(words)
        )

    def _merge_by_heap(self, symbols: list[int], ranks: Mapping[int, int]) -> list[int]:
        """Merge one word of any length with a heap and a linked list; -1 marks an empty slot."""
        size = len(symbols)
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, size))
        next_pos = [*range(1, size + 1), size]

        def rank_at(pos: int) -> int:
            return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], _NO_RANK)

        heap = sorted((rank_at(pos), pos) for pos in range(size))
        while heap[0][0] < _NO_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self.merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]


def token_names(definition: dict) -> list[str]:
    """Return all token strings, ordered by id."""
    vocab = {**definition["model"]["vocab"], **WordSplitter.of(definition).specials}
    return sorted(vocab, key=vocab.get)
