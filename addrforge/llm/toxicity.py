"""Score texts for toxicity with the subword classifier in :mod:`.subwords`.

The model is fitted on a bounded sample of the labelled texts. Scoring takes a single pass with no
shuffle.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
    zeroifnull,
)

from addrforge.llm.batches import with_computed_columns
from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.llm.subwords import SubwordClassifier, train
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import stage

THRESHOLD = 0.7
TEXTS_PER_LABEL = 3_000
TRAINING_BYTES = 20 << 20
DIMENSIONS = 8
PASSAGE_WORDS = 5
PASSES = 50

# A single text may use at most 1 / _LARGEST_SHARE of the training byte budget.
_LARGEST_SHARE = 16


def held_out() -> Column:
    """Return whether a row is in the holdout set: a third of rows, by ``doc_id`` checksum."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, texts_per_label: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts and their ``toxic`` labels in hash order, within row and byte limits."""
    hashed_labels = labels.withColumn("lot", xxhash64("doc_id"))
    sampled_labels = union_all(
        hashed_labels.filter(col("toxic") == label)
        .orderBy("lot")
        .limit(texts_per_label)
        for label in (0, 1)
    )
    size = zeroifnull(octet_length("text"))
    sample = stage(
        texts.join(broadcast(sampled_labels), "doc_id")
        .filter(size <= max_bytes // _LARGEST_SHARE)
        .groupBy("lot", "toxic")
        .agg(F.min("text").alias("text"))
    )
    sizes = sample.select("lot", size.alias("size")).toArrow().sort_by("lot")
    over_budget = sizes["lot"].to_numpy()[
        sizes["size"].to_numpy().cumsum(dtype=np.int64) > max_bytes
    ]
    if len(over_budget):
        sample = sample.filter(col("lot") < int(over_budget[0]))
    return sample.toArrow().sort_by("lot")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    training_bytes: int = TRAINING_BYTES,
    dimensions: int = DIMENSIONS,
    passage_words: int = PASSAGE_WORDS,
    epochs: int = PASSES,
) -> SubwordClassifier:
    """Train a classifier on documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Training uses a hash-based stratified sample of at most ``texts_per_label`` whole texts per
    label, capped at ``training_bytes`` in total and a sixteenth of that per text. This keeps the
    minority class well represented, while sample weights restore the class proportions of the full
    labelled set.

    Documents are deduplicated by id, keeping the minimum text and treating the id as toxic if any
    of its labels is. Invalid labels and labels with no matching document are ignored. Null or empty
    texts contribute only to the class prior. With no labels, the model scores every text 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = stage(
        labels.selectExpr("bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS toxic")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sample = _sample_training_texts(
        texts, valid_labels, texts_per_label, training_bytes
    )
    sample_labels = sample["toxic"].to_numpy()
    class_counts = np.array(
        valid_labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    sample_weights = (
        class_counts[sample_labels] / np.bincount(sample_labels)[sample_labels]
    )
    sample_texts = sample["text"].combine_chunks()
    return train(
        sample_texts, sample_labels, sample_weights, dimensions, passage_words, epochs
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and a ``predicted`` label.

    ``predicted`` is 1 if ``score >= threshold`` and 0 otherwise. The score depends only on the
    text, so identical texts get identical scores. Null or blank texts get the bias-only score.

    All input rows and columns are preserved, including duplicates and rows with a null id. Existing
    ``score`` and ``predicted`` columns are overwritten. Empty input produces empty output.
    """
    # At most one vector per bucket: 40 MB with eight dimensions, regardless of corpus size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "score": SubwordClassifier(**broadcast_model.value).score(batch["text"])
        }

    scored = with_computed_columns(fold(docs), score_batch, {"score": "double"})
    predicted = (col("score") >= threshold).cast("int")
    return unpack_columns(
        scored.withColumn("predicted", predicted), docs, "score", "predicted"
    )
