"""Score matches between cities and official municipalities with a trained model.

Cities that already have a registry code provide the training data: the official name of that code
is a positive example, and other similar names in the same state are negative examples. A logistic
regression on name similarity features then scores the cities without a code against the names that
have an unclaimed code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    exp,
    expr,
    least,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    size,
    struct,
    trim,
    try_divide,
    xxhash64,
)

from addrforge.functions.addresses import SEAT_SUFFIX
from addrforge.functions.text import fold, trigrams
from addrforge.operators.joins import flag_matches, lookup_join
from addrforge.operators.official_codes import unclaimed, with_uf
from addrforge.operators.ordering import number_rows
from addrforge.operators.similarity import find_pairs_within_two_edits
from addrforge.sources.scratch import checkpoint

HOLDOUT_MODULUS = 5

_NAME_KEY = ["uf", "entry_key"]


@dataclass(frozen=True)
class MatcherResult:
    """Scored ``matches`` for cities without a code, and one row of holdout ``evaluation`` metrics.

    The evaluation baseline predicts a match when the normalized names are equal.
    """

    matches: DataFrame
    evaluation: DataFrame


def _features() -> Column:
    """Build the feature array, kept coarse so there are under a thousand distinct vectors."""
    city_trigrams = trigrams("city_key")
    entry_trigrams = trigrams("entry_key")
    jaccard = try_divide(
        size(array_intersect(city_trigrams, entry_trigrams)),
        size(array_union(city_trigrams, entry_trigrams)),
    )
    features = [
        col("city_key") == col("entry_key"),
        levenshtein("city_key", "entry_key") <= 2,
        least(levenshtein("city_key", "entry_key"), lit(8)) / 8,
        F.round(coalesce(jaccard, lit(0.0)), 1),
        col("city_key") != col("base_key"),
        col("has_parent"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _candidate_pairs(cities: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each city with its candidate official names (``entry_key``).

    Candidates are all names within two edits, ignoring the city's trailing parentheses. For
    training, a city with a code is also paired with that code's name and its two alphabetical
    neighbours. A ``held_out`` city is not, so it is evaluated on the same pairs that a city without
    a code would get.
    """
    names = number_rows(entries.select(*_NAME_KEY).distinct(), _NAME_KEY)
    similar_names = find_pairs_within_two_edits(
        names.selectExpr("uf", "entry_key AS text"),
        cities.selectExpr("uf", "base_key AS text").distinct(),
        "uf",
    ).selectExpr("uf", "left_text AS entry_key", "right_text AS base_key")
    adjacent_positions = lookup_join(entries, names, _NAME_KEY).selectExpr(
        "uf", "code", "explode(sequence(position - 1, position + 1)) AS position"
    )
    adjacent_names = lookup_join(
        adjacent_positions.distinct(), names, ["uf", "position"], "inner"
    )
    pairs_by_name = lookup_join(cities, similar_names, ["uf", "base_key"], "inner")
    pairs_by_code = lookup_join(
        cities.filter("NOT held_out"),
        adjacent_names.drop("position"),
        ["uf", "code"],
        "inner",
    )
    return pairs_by_name.unionByName(pairs_by_code).distinct()


def _fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a scoring expression over ``features``.

    The score is null unless the examples include both classes.
    """
    weighted = checkpoint(
        examples.groupBy("features", "label").agg(count("*").alias("weight"))
    )
    if not weighted.agg(F.min("label") < F.max("label")).head()[0]:
        return lit(None).cast("double")
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    model = estimator.fit(weighted.withColumn("features", array_to_vector("features")))
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)


def score_matches(
    cities: DataFrame, states: DataFrame, entries: DataFrame
) -> MatcherResult:
    """Train on the cities that have a code and score the candidates for those that do not.

    Entries with the same normalized name are deduplicated to the lowest unclaimed code.
    """
    normalized_cities = checkpoint(
        with_uf(cities, states)
        .selectExpr(
            "uf",
            "id AS city_id",
            "name AS city_name",
            "ibge_municipality_code AS code",
            "parent_city_id IS NOT NULL AS has_parent",
        )
        .withColumn("city_key", fold("city_name"))
        .withColumn("base_key", trim(regexp_replace("city_key", SEAT_SUFFIX, "")))
        .withColumn("held_out", pmod(xxhash64("city_id"), HOLDOUT_MODULUS) == 0)
    )
    registry = checkpoint(
        entries.select("uf", "code", "name", fold("name").alias("entry_key"))
    )
    pairs = flag_matches(
        _candidate_pairs(normalized_cities, registry), registry.drop("name"), "is_match"
    )
    pairs = checkpoint(
        pairs.withColumns(
            {
                "features": _features(),
                "label": expr("if(code IS NULL, NULL, double(is_match))"),
            }
        )
    )
    scored = pairs.withColumn(
        "score", _fit(pairs.filter("label IS NOT NULL AND NOT held_out"))
    )

    evaluation = scored.filter("label IS NOT NULL AND held_out").selectExpr(
        "count(*) AS test_pairs",
        "avg(double(double(score >= 0.5) = label)) AS accuracy",
        "avg(double(double(city_key = entry_key) = label)) AS baseline_accuracy",
        "avg(if(score >= 0.5, label, NULL)) AS precision",
        "avg(if(label = 1, double(score >= 0.5), NULL)) AS recall",
    )
    min_entry = F.min(struct("code", col("name").alias("official_name")))
    unclaimed_entries = (
        unclaimed(registry, cities).groupBy(*_NAME_KEY).agg(min_entry.alias("entry"))
    )
    candidates = lookup_join(
        scored.filter("code IS NULL"), unclaimed_entries, _NAME_KEY, "inner"
    )
    sort_key = struct(-col("score"), "entry")
    best_per_city = candidates.groupBy("city_id").agg(F.min(sort_key).alias("best"))
    matches = lookup_join(candidates, best_per_city, "city_id").select(
        "city_id",
        "city_name",
        "uf",
        "entry.*",
        "score",
        (sort_key == col("best")).alias("is_best"),
    )
    return MatcherResult(matches, evaluation)
