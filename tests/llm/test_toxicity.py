"""Test the subword classifier against a reference implementation and on held-out and misspelt texts.

The injected insults and their misspellings are synthetic test data.
"""

import random
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from addrforge.llm import queries, toxicity
from addrforge.llm.subwords import BUCKETS, POOLING_ORDER, MIN_BAG_SIZE, Bags, subwords
from addrforge.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, rows_of, stored, to_sorted_tuples

MISSPELLINGS = {
    "blockhead": "blokhead",
    "scoundrel": "SCOUNDRELLL!!",
    "wretched": "wretch3d",
    "nincompoop": "nincompooop",
}


def create_labels_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, toxic int")


def random_text_with_words(rng, words):
    return " ".join(f"{random_text(rng, rng.randint(5, 40))} {word}" for word in words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    toxic = [
        random_text_with_words(rng, rng.choices(list(MISSPELLINGS), k=2))
        for _ in range(150)
    ]
    texts = toxic + [random_text(rng, rng.randint(10, 80)) for _ in range(850)]
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))]
    )
    return documents(spark, enumerate(texts)), labels_df


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def reference_score(model, text):
    """Average each passage's vectors, apply the softmax, and take the power mean of the odds."""
    vectors = dict(zip(model.buckets.tolist(), model.embeddings, strict=True))
    zero_vector = np.zeros(model.embeddings.shape[1])
    words = (text or "").split()
    num_passages = max(-(-len(words) // model.passage_words), 1)
    odds = []
    for n in range(num_passages):
        passage = words[
            n * len(words) // num_passages : (n + 1) * len(words) // num_passages
        ]
        bag = [
            vectors.get(b, zero_vector)
            for b in subwords(pa.array(passage, pa.string())).values
        ]
        bag += [zero_vector] * (MIN_BAG_SIZE - len(bag))
        logits = model.weights @ np.mean(bag, axis=0, dtype=np.float64) + model.biases
        odds.append(np.exp(logits[1] - logits[0]))
    pooled_odds = np.mean(np.power(odds, POOLING_ORDER)) ** (1 / POOLING_ORDER)
    return pooled_odds / (1 + pooled_odds)


def test_subwords_are_character_ngrams_with_boundary_markers():
    words = ["çáo", "ÇÁO!", "çáos", "a", "..."]
    actual = [set(buckets.tolist()) for buckets in subwords(pa.array(words))]
    assert [len(buckets) for buckets in actual] == [6, 6, 10, 1, 0]
    assert actual[0] == actual[1] and len(actual[0] & actual[2]) == len(
        ["<çá", "çáo", "<çáo"]
    )


def test_scores_match_reference_implementation(model):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "?!",
        *[random_text_with_words(rng, ["wretched", "é"][: n % 3]) for n in range(30)],
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(expected, rel=1e-4)


def test_block_size_does_not_affect_training_or_scoring():
    rng = random.Random(6)
    generated_texts = [
        random_text_with_words(rng, ["wretched", "é"][n % 2 :]) for n in range(20)
    ]
    texts = pa.array([None, "?!", *generated_texts])

    def train_and_score():
        labels = np.arange(1, len(texts) + 1) % 2
        return (
            toxicity.train(texts, labels, np.ones(len(texts)), 4, 5, 3)
            .score(texts)
            .tolist()
        )

    with patch.multiple(
        "addrforge.llm.subwords", _WORDS_PER_BLOCK=7, _MEMBERS_PER_BLOCK=11
    ):
        small_block_scores = train_and_score()
    assert small_block_scores == train_and_score()


def test_pooling_gradient_matches_finite_difference():
    rng = random.Random(3)
    bags = Bags.of(pa.array([random_text(rng, 23), "", random_text(rng, 4)]), 5)
    values, direction = np.random.default_rng(3).normal(size=(2, BUCKETS))
    baseline, passage_weights = bags.pool(bags.means(values))
    perturbed, _ = bags.pool(bags.means(values + 1e-6 * direction))
    derivative = bags.spread(passage_weights, BUCKETS) @ direction
    assert (perturbed - baseline).sum() / 1e-6 == pytest.approx(derivative, abs=1e-5)


def test_repeated_short_word_is_not_overweighted():
    values = np.zeros(BUCKETS)
    values[subwords(pa.array(["ha", "scoundrel"])).values] = 1
    texts = pa.array(["ha ha ha ha ha", "quite another scoundrel came by"])
    short_word_mean, insult_mean = Bags.of(texts, 5).means(values)
    assert short_word_mean < insult_mean


def test_multiple_toxic_passages_outweigh_single_outlier():
    bags = Bags.of(pa.array(["word " * 500] * 2), 5)
    outlier_logits, repeated_logits = np.full((2, 100), -30.0)
    outlier_logits[0], repeated_logits[:10] = 15, 10
    (outlier_pooled, repeated_pooled), _ = bags.pool(
        np.append(outlier_logits, repeated_logits)
    )
    assert outlier_pooled < 0 < repeated_pooled


def test_detects_unseen_misspellings_without_false_positives(model):
    rng = random.Random(4)
    toxic = [
        random_text_with_words(rng, rng.choices(list(MISSPELLINGS.values()), k=2))
        for _ in range(100)
    ]
    clean_scores = model.score(pa.array([random_text(rng, 50) for _ in range(300)]))
    toxic_scores = model.score(pa.array(toxic))
    assert clean_scores.max() < min(toxic_scores.min(), 0.1)
    assert np.mean(toxic_scores >= toxicity.THRESHOLD) > 0.7


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    rows = {
        row["doc_id"]: row for row in rows_of(queries.toxicity_scores(spark, large_dir))
    }
    assert rows.keys() == {doc["doc_id"] for doc in stored(large_dir, "documents")}
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    predictions = {0: [], 1: []}
    for label in stored(large_dir, "labels"):
        if rows[label["doc_id"]]["held_out"]:
            predictions[label["toxic"]].append(rows[label["doc_id"]]["predicted"])
    assert np.mean(predictions[1]) > 0.9 and np.mean(predictions[0]) < 0.01


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_label = labels_df["toxic"].bitwiseXOR(toxicity.held_out().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    data_dirs = (small_dir, str(tmp_path))
    expected, actual = (
        to_sorted_tuples(queries.toxicity_scores(spark, path)) for path in data_dirs
    )
    assert expected == actual


def test_training_sample_respects_limits_and_preserves_class_priors(corpus):
    with patch.object(toxicity, "train") as mock_train:
        fit_toxicity(*corpus, texts_per_label=100)
        _, labels, sample_weights = mock_train.call_args.args[:3]
        assert np.bincount(labels).tolist() == [100, 100]
        assert np.bincount(labels, sample_weights) == pytest.approx([850, 150])
        fit_toxicity(*corpus, training_bytes=20_000)
        assert (
            19_000 < sum(map(len, mock_train.call_args.args[0].to_pylist())) <= 20_000
        )


def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark, model):
    long_text = random_text(random.Random(5), 700_000)
    rows = [
        (None, "blockhead"),
        (1, None),
        (2, ""),
        (3, "blockhead"),
        (3, "blockhead"),
        (4, long_text),
    ]
    rows += [(5, long_text + " blockhead" * 10), (6, "x" * 2_000_000)]
    result_df = score_toxicity(
        with_clashing_columns(documents(spark, rows), "score"), model
    )
    actual = to_sorted_tuples(result_df, "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [1, 0, 0, 1, 1, 0, 1, 0]
    assert actual[1][2] == actual[2][2] and actual[0][2] == actual[3][2]
    assert keeps_clashing_columns(rows_of(result_df))
    at_threshold_df = score_toxicity(
        documents(spark, rows[1:2]), model, threshold=actual[1][2]
    )
    assert to_sorted_tuples(at_threshold_df, "predicted") == [(1,)]
    assert rows_of(score_toxicity(documents(spark, []), model)) == []


def test_handles_invalid_unmatched_and_conflicting_labels(spark):
    docs_df = documents(
        spark, [(1, "blockhead"), (1, "zzz"), (2, None), (3, "kalo"), (None, "x")]
    )
    invalid_labels = [(None, 1), (9, 1), (3, None), (3, 7)]
    for input_df in (docs_df, documents(spark, [])):
        untrained_model = fit_toxicity(
            input_df, create_labels_df(spark, invalid_labels)
        )
        assert untrained_model.score(pa.array(["blockhead", None])).tolist() == [
            0.5,
            0.5,
        ]
    labels_df = with_clashing_columns(
        create_labels_df(spark, [(1, 0), (1, 1), (2, 0), (3, 0)]), "text"
    )
    toxic_score, clean_score = fit_toxicity(docs_df, labels_df).score(
        pa.array(["blockhead", "kalo"])
    )
    assert toxic_score > 0.9 and clean_score < 0.1
