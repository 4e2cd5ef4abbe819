"""A minimal acyclic finite-state transducer from words to token ids, stored in flat arrays."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from addrforge.llm.batches import RaggedArray, lengths_to_offsets

# Words never contain spaces, so a space can safely label each word's final arc.
_END_OF_WORD = ord(" ")


@dataclass(frozen=True)
class Lexicon:
    """A transducer whose byte-labelled arcs emit token ids as soon as the prefix determines them.

    Equivalent states are merged, so words share suffixes as well as prefixes (Mihov and Maurel,
    2001). The start state is stored last. Each state has four 64-bit ``label_bits`` entries that
    form a bitmap of the bytes it accepts. An arc's index is the number of set bits before its own.
    """

    label_bits: np.ndarray
    arcs_before: np.ndarray
    arc_targets: np.ndarray
    arc_ids: np.ndarray
    arc_id_offsets: np.ndarray

    @staticmethod
    def compile(entries: Mapping[bytes, tuple[int, ...]]) -> Lexicon:
        """Build the minimal transducer that maps exactly these words to their token ids."""
        states: dict[tuple, int] = {}

        def build_state(
            group: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, subgroup in groupby(group, lambda entry: entry[0][depth]):
                subgroup = list(subgroup)
                prefix = commonprefix([ids for _, ids in subgroup])
                target = build_state(
                    [] if label == _END_OF_WORD else subgroup, depth + 1, len(prefix)
                )
                arcs.append((label, target, prefix[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted((word + b" ", ids) for word, ids in entries.items()), 0, 0)
        arcs = [
            (state * 256 + label, *rest)
            for out_arcs, state in states.items()
            for label, *rest in out_arcs
        ]
        bits = np.array([bit for bit, _, _ in arcs], np.uint64)
        label_bits = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(label_bits, bits >> 6, np.uint64(1) << (bits & 63))
        return Lexicon(
            label_bits,
            lengths_to_offsets(np.bitwise_count(label_bits)).astype(np.int32),
            np.array([target for _, target, _ in arcs], np.int32),
            np.fromiter(chain.from_iterable(ids for _, _, ids in arcs), np.int32),
            lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        )

    @property
    def states(self) -> int:
        """The number of states."""
        return len(self.label_bits) // 4

    def look_up(self, words: RaggedArray) -> RaggedArray:
        """Return each word's token ids (empty if unknown), advancing all words a byte per step."""
        labels = words.ended_by(_END_OF_WORD)
        path = np.zeros(len(labels.values), np.int32)
        accepted = np.zeros(len(labels.values), bool)
        position = labels.offsets[:-1]
        state = np.full(len(position), self.states - 1)
        while len(position):
            label = labels.values[position]
            slot = 4 * state + (label >> 6)
            bit = np.uint64(1) << (label & 63).astype(np.uint64)
            bits = self.label_bits[slot]
            arc = self.arcs_before[slot] + np.bitwise_count(bits & (bit - np.uint64(1)))
            has_arc = (bits & bit) != 0
            path[position], accepted[position] = arc, has_arc
            active = np.flatnonzero(has_arc & (label != _END_OF_WORD))
            position = position[active] + 1
            state = self.arc_targets[arc[active]]
        in_vocab = np.repeat(accepted[labels.offsets[1:] - 1], labels.lengths)
        paths = RaggedArray(path, labels.offsets).where(in_vocab)
        return RaggedArray(self.arc_ids, self.arc_id_offsets).expand(paths)
