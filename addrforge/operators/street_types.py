"""Predict a street's type from its name with a decision list (Yarowsky, 1994).

Training counts how often each name feature co-occurs with each street type. Prediction uses the
type of the name's most reliable feature. The model is a table of counts, so training and inference
are aggregations and joins, and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    regexp_replace,
    right,
    struct,
    substring_index,
    when,
    xxhash64,
)

from addrforge.functions.text import fold
from addrforge.operators.joins import lookup_join
from addrforge.sources.scratch import checkpoint

HOLDOUT_MODULUS = 5

# Smoothing pseudocount: each feature is scored with this many extra errors to penalize rare ones.
_UNCERTAINTY_WEIGHT = 10


def _extract_features(name: Column) -> Column:
    """Extract the first word, suffixes and letter/digit pattern of a normalized name."""
    first_word = substring_index(name, " ", 1)
    shape = regexp_replace(regexp_replace(name, r"\p{L}+", "a"), "[0-9]+", "9")
    features = {
        "first:": first_word,
        "first-ending:": right(first_word, lit(3)),
        "ending:": right(name, lit(3)),
        "shape:": shape,
    }
    return array(*[concat(lit(prefix), value) for prefix, value in features.items()])


def with_split(streets: DataFrame) -> DataFrame:
    """Add ``split``: unlabelled if the type is empty, otherwise test or train by id hash."""
    is_holdout = pmod(xxhash64("id"), HOLDOUT_MODULUS) == 0
    split = when(col("street_type") == "", "unlabelled").when(is_holdout, "test")
    return streets.withColumn("split", split.otherwise("train"))


def _fit_rules(train_df: DataFrame) -> DataFrame:
    """Fit one ``rule`` per feature: a struct of its smoothed error rate and most frequent type."""
    features = train_df.select(
        "street_type", explode(_extract_features(col("text"))).alias("clue")
    )
    majority_type = min_by("street_type", struct(-col("count"), "street_type"))
    error_rate = 1 - F.max("count") / (F.sum("count") + _UNCERTAINTY_WEIGHT)
    rule = struct(error_rate.alias("doubt"), majority_type.alias("street_type"))
    return (
        features.groupBy("clue", "street_type")
        .count()
        .groupBy("clue")
        .agg(rule.alias("rule"))
    )


def predict(streets: DataFrame) -> DataFrame:
    """Return each street's ``split`` and ``predicted_type``, fitting on the train split only."""
    normalized = checkpoint(
        with_split(streets).select(
            "id", "street_type", "split", fold("name").alias("text")
        )
    )
    train_df = normalized.filter("split = 'train'")
    type_counts = train_df.groupBy("street_type").count()
    fallback = type_counts.agg(
        min_by("street_type", struct(-col("count"), "street_type"))
    )
    features = normalized.select(
        "id",
        "street_type",
        "split",
        explode(_extract_features(col("text"))).alias("clue"),
    )
    return (
        lookup_join(features, _fit_rules(train_df), "clue")
        .groupBy("id", "street_type", "split")
        .agg(F.min("rule")["street_type"].alias("predicted_type"))
        .withColumn("predicted_type", coalesce("predicted_type", fallback.scalar()))
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of the majority train class."""
    per_type = predictions.groupBy("street_type").agg(
        expr("count_if(split = 'train') AS train"),
        expr("count_if(split = 'test') AS test"),
        expr("count_if(split = 'test' AND predicted_type = street_type) AS hits"),
    )
    return per_type.selectExpr(
        "coalesce(sum(test), 0) AS test_rows",
        "try_divide(sum(hits), sum(test)) AS accuracy",
        "try_divide(min_by(test, struct(-train, street_type)), sum(test)) AS baseline_accuracy",
    )
