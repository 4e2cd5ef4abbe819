"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, pmod, xxhash64

from addrforge.errors import RejectedInputError
from addrforge.functions.documents import typed_literal
from addrforge.llm.batches import (
    RaggedArray,
    as_bytes,
    map_slices,
    slice_batches,
    with_computed_columns,
)
from addrforge.llm.columns import fold, unpack_columns
from addrforge.llm.shingles import SimilarityConfig

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
TEXTS_PER_LANGUAGE = 1000
MIN_SIMILARITY = 0.4
# Caps the model at 128 MB, since it is collected to the driver and broadcast.
MAX_CENTROIDS = 4096

_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
# Odd multipliers for hashing n-grams of 2, 3 and 4 bytes.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_BYTES_PER_STEP = 1 << 20
_CLUSTERING_PASSES = 10
# Signature settings for removing near-duplicates from the training sample.
_DUPLICATE_SIMILARITY = SimilarityConfig.of(
    words=5, threshold=0.75, coordinates=32, miss_rate=1e-4
)
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout, based on a checksum of ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def count_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the counts of hashed n-grams (2 to 4 UTF-8 bytes) over each full text.

    Text is lowercased, and consecutive ASCII non-letters are collapsed into a single space.
    """
    for text in as_bytes(pc.utf8_lower(texts)):
        letters = np.frombuffer(b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8)
        collapsed = letters[1:][(letters[1:] != 32) | (letters[:-1] != 32)].tobytes()
        windows = np.ndarray(
            len(collapsed), "<u4", b" " + collapsed + b"   ", strides=1
        )
        counts = np.zeros(_FEATURES, np.float32)
        for start in range(0, len(windows), _BYTES_PER_STEP):
            chunk = windows[start : start + _BYTES_PER_STEP].copy()
            hashes = [
                (chunk & (1 << 8 * n) - 1) * factor
                for n, factor in _HASH_MULTIPLIERS.items()
            ]
            counts += np.bincount(
                np.concatenate(hashes) >> 32 - _FEATURE_BITS, minlength=_FEATURES
            )
        yield counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("...d,...d->...", vectors, vectors))
    return vectors / np.maximum(norms, 1e-30)[..., None]


def _spherical_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids, seeded from equal-sized bins of similarity to the mean."""
    similarity_ranks = np.argsort(
        np.argsort(points @ points.sum(axis=0), kind="stable")
    )
    labels = similarity_ranks * k // len(points)
    for _ in range(_CLUSTERING_PASSES):
        membership = (np.unique(labels)[:, None] == labels).astype(np.float32)
        centroids = _l2_normalize(membership @ points)
        labels = np.argmax(points @ centroids.T, axis=1)
    return centroids


def _deduplicate_signatures(signatures: np.ndarray) -> np.ndarray:
    """Return the indices of signatures that are not near-duplicates of an earlier one."""
    matches = (
        (signatures[:i] == signature).sum(axis=1)
        for i, signature in enumerate(signatures)
    )
    return np.flatnonzero(
        [
            counts.max(initial=0) < _DUPLICATE_SIMILARITY.min_matches
            for counts in matches
        ]
    )


def _leave_one_out_cosines(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's cosine to its nearest centroid, leaving it out of its own cluster."""
    cosines = points @ centroids.T
    labels = cosines.argmax(axis=1)
    sums = (np.arange(len(centroids))[:, None] == labels).astype(np.float32) @ points
    cosines[np.arange(len(points)), labels] = np.einsum(
        "nd,nd->n", points, _l2_normalize(sums[labels] - points)
    )
    return np.clip(cosines.max(axis=1), 1e-6, 1)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``idf`` weights and unit-norm ``centroids``, each labelled with a language.

    Sampling noise puts short texts further from every centroid. A text with n n-grams has a typical
    cosine similarity of ``sqrt(n / (n + spread))``; ``spreads`` holds each centroid's spread.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute each n-gram's smoothed inverse document frequency over all ``num_docs`` texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for batch in slice_batches(batches):
            for counts in count_ngrams(batch["text"]):
                doc_freqs += counts > 0
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    partial = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = partial.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _sample_vectors(
    labelled: DataFrame, doc_counts: dict, limit: int, idf: np.ndarray
) -> DataFrame:
    """Sample up to ``limit`` texts per language as unit ``vector``, ``ngrams``, ``signature``."""

    def vectorise(batch: pa.RecordBatch) -> dict:
        rows = [
            (c.sum(), _l2_normalize(c * idf).tobytes())
            for c in count_ngrams(batch["text"])
        ]
        ngrams, vectors = zip(*rows, strict=True)
        columns = {"ngrams": np.array(ngrams, np.float64), "vector": pa.array(vectors)}
        signatures = [
            _DUPLICATE_SIMILARITY.signature(s).tobytes()
            for s in _DUPLICATE_SIMILARITY.shingle_sets(batch["text"])
        ]
        return {
            "lang": batch["lang"],
            "lot": batch["lot"],
            **columns,
            "signature": signatures,
        }

    doc_count = typed_literal(doc_counts, "map<string, bigint>")[col("lang")]
    hashed = labelled.withColumn("lot", pmod(xxhash64("doc_id", "text"), doc_count))
    schema = "lang string, lot bigint, ngrams double, vector binary, signature binary"
    vectors = map_slices(
        hashed.filter(col("lot") < limit), vectorise, schema, limit=1 << 16
    )
    window = Window.partitionBy("lang").orderBy("lot", "ngrams", "signature", "vector")
    row_number = F.row_number().over(window)
    return vectors.withColumn("place", row_number).filter(col("place") <= limit)


def fit_languages(
    docs: DataFrame,
    centroids: int = CENTROIDS_PER_LANGUAGE,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such rows. Each language's ``centroids`` are fitted in a single
    task, on a hash-based sample of at most ``texts_per_language`` full texts. Duplicates and
    near-duplicates count towards the frequencies but are removed from the sample, because a large
    group of them would make every other text look like an outlier. A language with only one text
    has no usable spread estimate and rejects nothing. With no eligible rows, the model is empty.
    """
    labelled = docs.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(doc_counts) * centroids > MAX_CENTROIDS:
        raise RejectedInputError(
            f"the languages would need over {MAX_CENTROIDS} centroids"
        )
    if not doc_counts:
        return LanguageModel(
            np.ones(_FEATURES), [], np.zeros((0, _FEATURES)), np.zeros(0)
        )
    idf = _compute_idf(labelled, sum(doc_counts.values()))

    def fit_centroids(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        signatures = RaggedArray.of_bytes(
            rows["signature"].combine_chunks()
        ).values.view(np.uint64)
        rows = rows.take(_deduplicate_signatures(signatures.reshape(len(rows), -1)))
        vector_bytes = RaggedArray.of_bytes(rows["vector"].combine_chunks())
        points = vector_bytes.values.view(np.float32).reshape(len(rows), _FEATURES)
        lang_centroids = _spherical_k_means(points, centroids)
        cosines = _leave_one_out_cosines(points, lang_centroids)
        spread = np.median(rows["ngrams"].to_numpy() * (cosines**-2 - 1))
        metadata = {"lang": rows["lang"][0].as_py(), "spread": float(spread)}
        return pa.Table.from_pylist(
            [metadata | {"centroid": c.tobytes()} for c in lang_centroids]
        )

    samples_by_lang = _sample_vectors(
        labelled, doc_counts, texts_per_language, idf
    ).groupBy("lang")
    schema = "lang string, spread double, centroid binary"
    rows = sorted(samples_by_lang.applyInArrow(fit_centroids, schema).collect())
    matrix = np.frombuffer(b"".join(row["centroid"] for row in rows), np.float32)
    spreads = np.array([row["spread"] for row in rows])
    return LanguageModel(
        idf, [row["lang"] for row in rows], matrix.reshape(-1, _FEATURES), spreads
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add the nearest centroid's language (``lang_pred``) and cosine similarity (``score``).

    Also adds ``rejected``, which is true when the score is below ``min_similarity`` times the
    typical score for a text of that length, e.g. for unknown scripts, noise or highly repetitive
    text. Rejected rows still report their nearest language. Prediction uses only the full ``text``
    and requires no shuffle.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. An empty model
    labels all other texts ``und`` too, but does not reject them. Ties go to the language that sorts
    first. All rows and other columns are preserved, including duplicates and rows with null ids.
    Output columns overwrite existing columns of the same name. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify(batch: pa.RecordBatch) -> dict:
        local_model = LanguageModel(**broadcast_model.value)
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        rejected = ~has_letter.to_numpy(zero_copy_only=False)
        languages = [UNDETERMINED] * len(batch)
        scores = np.zeros(len(batch))
        rows = np.flatnonzero(~rejected & bool(local_model.languages))
        for row, counts in zip(
            rows, count_ngrams(batch["text"].take(rows)), strict=True
        ):
            cosines = np.einsum(
                "cd,d->c",
                local_model.centroids,
                _l2_normalize(counts * local_model.idf),
            )
            nearest, ngrams = cosines.argmax(), counts.sum()
            expected_score = np.sqrt(ngrams / (ngrams + local_model.spreads[nearest]))
            languages[row], scores[row] = local_model.languages[nearest], min(
                cosines[nearest], 1
            )
            rejected[row] = scores[row] < min_similarity * expected_score
        return {"lang_pred": pa.array(languages), "score": scores, "rejected": rejected}

    new_cols = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    return unpack_columns(
        with_computed_columns(fold(docs), classify, new_cols), docs, *new_cols
    )
