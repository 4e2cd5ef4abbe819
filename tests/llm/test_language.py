"""Test the language classifier's cosine scores, held-out accuracy and outlier rejection."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from addrforge.errors import RejectedInputError
from addrforge.llm import language, queries
from addrforge.llm.language import fit_languages, held_out, identify_languages
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, rows_of, stored, to_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 300 + ["bb"] * 20
    rows = [
        (n, random_text(rng, rng.randint(20, 300), lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, random_text(rng, 50), "aa"),
        (400, None, "zz"),
        (401, "12", "zz"),
        (402, "ka", None),
    ]
    return fit_languages(
        frame(spark, rows, LABELLED_SCHEMA).repartition(3), texts_per_language=100
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    rows = rows_of(queries.language_id(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.97
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.05


def reference_ngram_counts(text):
    """Count the hashed n-grams in a text, one position at a time."""
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return Counter(
        int.from_bytes(data[start : start + n].ljust(n), "little") * multiplier % 2**32
        >> 19
        for start in range(len(data) - 1)
        for n, multiplier in language._HASH_MULTIPLIERS.items()
    )


def unit(vector):
    norm = math.hypot(*vector.values())
    return Counter({feature: value / norm for feature, value in vector.items()})


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, 40, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 15)
    ]
    doc_freq = Counter(
        feature for _, text, _ in rows for feature in reference_ngram_counts(text)
    )

    def vectorize(text):
        idf = {
            f: math.log((1 + len(rows)) / (1 + doc_freq[f])) + 1
            for f in reference_ngram_counts(text)
        }
        return unit(
            {f: count * idf[f] for f, count in reference_ngram_counts(text).items()}
        )

    centroids = {
        lang: unit(
            sum(
                (vectorize(text) for _, text, label in rows if label == lang), Counter()
            )
        )
        for lang in ("aa", "bb", "cc")
    }
    texts = [
        f"{random_text(rng, n, lang).title()}, 12 {random_text(rng, 3)}!"
        for n, _, lang in rows
    ]
    fitted_model = fit_languages(frame(spark, rows, LABELLED_SCHEMA), centroids=1)
    for row in rows_of(
        identify_languages(documents(spark, enumerate(texts)), fitted_model)
    ):
        vector = vectorize(row["text"])
        score, lang = max(
            (sum(vector[f] * c[f] for f in vector), lang)
            for lang, c in centroids.items()
        )
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(score, abs=1e-5),
        )


def test_results_are_independent_of_held_out_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    docs = queries.read_table(spark, small_dir, "documents")
    relabelled = docs.withColumn("lang", when(held_out(), "xx").otherwise(col("lang")))
    relabelled.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.language_id(spark, str(tmp_path))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        queries.language_id(spark, small_dir)
    )


def test_rejects_outliers_and_accepts_short_and_long_clean_texts(spark, model):
    rng = random.Random(2)
    assert sorted(set(model.languages)) == ["aa", "bb"] and len(model.languages) > 4
    clean = [
        (lang, random_text(rng, n, lang))
        for lang in ("aa", "bb")
        for n in (3, 30, 400_000)
    ]
    # Synthetic noise, and text in a script absent from the training data.
    outliers = [
        "".join(rng.choices("bcfghjqwxyz ", k=900)),
        random_text(rng, 100, "cc"),
    ]
    docs = documents(spark, enumerate([text for _, text in clean] + outliers))
    predictions = to_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "rejected"
    )
    assert [row[1:] for row in predictions[:6]] == [(lang, False) for lang, _ in clean]
    assert all(
        lang in ("aa", "bb") and rejected for _, lang, rejected in predictions[6:]
    )


def test_edge_case_rows_clashing_columns_and_empty_input(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?!"),
        (4, "kalomi taru"),
        (4, "kalomi taru"),
        (None, "kalo"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "Score", "lang")
    result = identify_languages(docs, model)
    assert (
        to_sorted_tuples(result, "lang_pred", "rejected")
        == [("aa", False)] * 3 + [("und", True)] * 3
    )
    assert to_sorted_tuples(result.filter("rejected"), "score") == [(0.0,)] * 3
    assert keeps_clashing_columns(rows_of(result))
    assert rows_of(identify_languages(documents(spark, []), model)) == []

    empty_model_result = identify_languages(
        docs, fit_languages(frame(spark, [], LABELLED_SCHEMA))
    )
    assert (
        to_sorted_tuples(empty_model_result, "lang_pred", "rejected")
        == [("und", False)] * 3 + [("und", True)] * 3
    )


def test_breaks_ties_alphabetically_and_rejects_oversized_model(spark):
    docs = frame(spark, [(1, "kalo", "zz"), (2, "kalo", "yy")], LABELLED_SCHEMA)
    assert (
        to_sorted_tuples(identify_languages(docs, fit_languages(docs)), "lang_pred")
        == [("yy",)] * 2
    )
    with pytest.raises(RejectedInputError):
        fit_languages(docs, centroids=3000)


@pytest.mark.parametrize("changed_words", [0, 2])
def test_training_duplicates_do_not_cause_rejection_of_short_clean_texts(
    spark, changed_words
):
    rng = random.Random(3)
    template = random_text(rng, 150)
    texts = [random_text(rng, rng.randint(20, 300)) for _ in range(100)]
    duplicates = [f"{template} {random_text(rng, changed_words)}" for _ in range(400)]
    baseline_model, skewed_model = (
        fit_languages(
            frame(
                spark,
                [(n, text, "aa") for n, text in enumerate(corpus)],
                LABELLED_SCHEMA,
            )
        )
        for corpus in (texts, texts + duplicates)
    )
    assert skewed_model.spreads[0] > baseline_model.spreads[0] / 2
    short_docs = documents(spark, [(n, random_text(rng, 3)) for n in range(300)])
    assert identify_languages(short_docs, skewed_model).filter("rejected").isEmpty()


def test_spread_estimate_excludes_self_similarity(spark, model):
    rng = random.Random(4)
    small_model = fit_languages(
        frame(
            spark, [(n, random_text(rng, 100), "aa") for n in range(3)], LABELLED_SCHEMA
        )
    )
    assert small_model.spreads[0] > model.spreads[0] / 2
