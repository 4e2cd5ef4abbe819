"""Word shingles, MinHash signatures, and a similarity self-join on a bounded block of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from addrforge.llm.batches import (
    RaggedArray,
    as_bytes,
    lengths_to_offsets,
    run_starts,
    split_on_whitespace,
)

_SHINGLES_PER_STEP = 1024
_COORDINATES_PER_STEP = 64
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold for near-duplicates and the number of MinHash matches they need."""

    words: int
    threshold: Fraction
    multipliers: np.ndarray
    min_matches: int

    @staticmethod
    def of(
        words: int, threshold: float, coordinates: int, miss_rate: float
    ) -> SimilarityConfig:
        """Build a config whose false negative rate at the threshold is at most ``miss_rate``."""
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        binomial_cdf = accumulate(
            math.comb(coordinates, n)
            * threshold**n
            * (1 - threshold) ** (coordinates - n)
            for n in range(coordinates)
        )
        min_matches = sum(probability <= miss_rate for probability in binomial_cdf)
        if not min_matches:
            raise ValueError("this threshold and miss rate need more coordinates")
        multipliers = (
            _mix_hash(np.arange(1, coordinates + 1, dtype=np.uint64) * _GOLDEN) | 1
        )
        return SimilarityConfig(
            words, Fraction(threshold).limit_denominator(), multipliers, min_matches
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each full text."""
        vocab, token_ids = split_on_whitespace(pc.ascii_lower(texts))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(vocab)), np.uint64
        )
        for word_hashes in RaggedArray(
            vocab_hashes[token_ids.values], token_ids.offsets
        ):
            width = min(self.words, len(word_hashes))
            shingles = word_hashes[: len(word_hashes) - width + 1].copy()
            for shift in range(1, width):
                shingles *= _GOLDEN
                shingles += word_hashes[shift : shift + len(shingles)]
            shingles = np.sort(_mix_hash(shingles))
            yield shingles[run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum shingle hash under each permutation."""
        min_hashes = np.full(len(self.multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = np.outer(
                self.multipliers, shingles[start : start + _SHINGLES_PER_STEP]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets with this overlap and summed size meet the Jaccard threshold."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )


class BlockJoin:
    """Similarity self-join of a bounded block, using posting lists, signatures and shingle sets."""

    def __init__(
        self, similarity: SimilarityConfig, texts: pa.Array, prefixes: RaggedArray
    ):
        self._similarity = similarity
        shingle_sets = list(similarity.shingle_sets(texts))
        self._signatures = np.array(
            [similarity.signature(shingles) for shingles in shingle_sets]
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, inverse, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._shared = RaggedArray(inverse, lengths_to_offsets(self._sizes)).where(
            doc_freqs[inverse] > 1
        )
        self._marks = np.zeros(len(doc_freqs), bool)
        keys, inverse = np.unique(prefixes.values, return_inverse=True)
        self._prefixes = RaggedArray(inverse, prefixes.offsets)
        self._lists = RaggedArray.grouped(prefixes.owners, inverse, len(keys))

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the component labels after merging each document with similar earlier ones.

        Documents in the same component are never compared. A merge keeps the smallest label.
        """
        labels = labels.copy()
        for doc in range(len(labels)):
            candidates = np.flatnonzero(
                np.bincount(self._lists.take(self._prefixes[doc]).values)
            )
            candidates = candidates[
                (labels[candidates] != labels[doc]) & (candidates < doc)
            ]
            candidates = self._colliding(doc, candidates)
            # Verify the best candidate first: a match lets us skip the rest of its component.
            for batch in (candidates[:1], candidates[1:]):
                batch = batch[labels[batch] != labels[doc]]
                if len(batch) and len(matches := self._confirmed(doc, batch)):
                    merged_labels = labels[[doc, *matches]]
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels

    def _colliding(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates with enough MinHash matches to the document, most matches first.

        Candidates come only from the short posting lists of its prefix. Rather than scanning the
        long lists, compare signatures directly and prune a candidate after too many mismatches.
        """
        num_hashes = self._signatures.shape[1]
        mismatches = np.zeros(len(candidates), np.int64)
        for start in range(0, num_hashes, _COORDINATES_PER_STEP):
            signature_slice = self._signatures[:, start : start + _COORDINATES_PER_STEP]
            mismatches += (signature_slice[candidates] != signature_slice[doc]).sum(
                axis=1
            )
            is_viable = mismatches <= num_hashes - self._similarity.min_matches
            candidates = candidates[is_viable]
            mismatches = mismatches[is_viable]
        return candidates[np.argsort(mismatches, kind="stable")]

    def _confirmed(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by exact Jaccard similarity. Singleton shingles cannot overlap."""
        doc_shingles = self._shared[doc]
        offsets = self._shared.offsets
        max_overlaps = np.minimum(
            len(doc_shingles), offsets[candidates + 1] - offsets[candidates]
        )
        candidates = candidates[
            self._similarity.reached(
                max_overlaps, self._sizes[candidates] + self._sizes[doc]
            )
        ]
        candidate_shingles = self._shared.take(candidates)
        self._marks[doc_shingles] = True
        overlaps = np.diff(
            lengths_to_offsets(self._marks[candidate_shingles.values])[
                candidate_shingles.offsets
            ]
        )
        self._marks[doc_shingles] = False
        return candidates[
            self._similarity.reached(
                overlaps, self._sizes[candidates] + self._sizes[doc]
            )
        ]
