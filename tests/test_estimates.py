"""Tests for the error bounds of approximate queries and ML models."""

import math
from collections import Counter, defaultdict

from addrforge import Warehouse
from addrforge.operators import street_types
from addrforge.plans.cities.registry import learn_city_matcher, run_matcher_training
from addrforge.plans.faces.reports import face_length_quantiles
from addrforge.plans.faces.sql import FACE_LENGTHS
from addrforge.plans.postal.reports import approx_postal_counts
from addrforge.plans.postal.sql import EXACT_POSTAL_COUNTS
from addrforge.plans.streets.names import run_type_prediction
from addrforge.sources.delivery import packed_delivery_path
from tests.models import CODE, ReferenceModel, fold
from tests.support import frame, rows_of, run_sql, stored, to_sorted_tuples


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    def index_by_state(rows):
        return {(row["uf"], row["is_total"]): row for row in rows}

    estimates = index_by_state(rows_of(approx_postal_counts(spark, data_dir)))
    exact = index_by_state(run_sql(EXACT_POSTAL_COUNTS, data_dir))
    assert estimates.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimates[key]["valid_rows"] == expected["valid_rows"]
        for name in ("approx_codes", "approx_streets"):
            assert abs(estimates[key][name] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )


def test_length_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lengths = defaultdict(list)
    for face in run_sql(FACE_LENGTHS, data_dir):
        lengths[int(face["municipality_code"] / 100_000)].append(face["metres"])
    rows = rows_of(face_length_quantiles(spark, data_dir))
    assert {row["state_code"]: row["faces"] for row in rows} == {
        k: len(v) for k, v in lengths.items()
    }
    for row in rows:
        sorted_lengths = sorted(lengths[row["state_code"]])
        n = row["faces"]
        for name, quantile in {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}.items():
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                sorted_lengths[low - 1] - 1e-6
                <= row[name]
                <= sorted_lengths[high - 1] + 1e-6
            )


def test_street_type_classifier_beats_majority_class_baseline_on_test_split(
    spark, sample_dir
):
    warehouse = Warehouse(spark, sample_dir)
    run_type_prediction(warehouse)
    rows = rows_of(warehouse.read("street_type_predictions"))
    names = {street["id"]: street["name"] for street in stored(sample_dir, "streets")}
    train_counts = Counter(
        row["street_type"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = sum(
        row["predicted_type"] == row["street_type"] for row in test_rows
    ) / len(test_rows)
    baseline = sum(
        row["street_type"] == train_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)

    assert sorted(row["id"] for row in rows) == sorted(names)
    assert all(
        (row["split"] == "unlabelled") == (row["street_type"] == "") for row in rows
    )
    assert {row["predicted_type"] for row in rows} <= train_counts.keys()
    assert len({(names[row["id"]], row["predicted_type"]) for row in rows}) == len(
        set(names.values())
    )
    assert 0.15 <= len(test_rows) / (len(test_rows) + train_counts.total()) <= 0.25
    assert accuracy >= baseline + 0.1
    assert to_sorted_tuples(warehouse.read("street_type_accuracy")) == [
        (len(test_rows), accuracy, baseline)
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir):
    streets = street_types.with_split(Warehouse(spark, awkward_dir).read("streets"))
    relabelled = streets.selectExpr(
        "id", "name", "if(split = 'test', 'Leak', street_type) AS street_type"
    )
    before, after = (
        to_sorted_tuples(street_types.predict(df), "id", "predicted_type")
        for df in (streets, relabelled)
    )
    assert before == after


def test_prediction_is_null_without_labelled_streets(spark):
    streets = frame(
        spark, [(1, "", "Um")], "id bigint, street_type string, name string"
    )
    assert to_sorted_tuples(street_types.predict(streets)) == [
        (1, "", "unlabelled", None)
    ]


def test_city_matcher_beats_exact_match_baseline_and_accepts_exact_matches(
    spark, large_dir
):
    # Only the large dataset has misspelt names in its test split, and the model needs
    # those to outperform the baseline.
    warehouse = Warehouse(spark, large_dir)
    model = ReferenceModel(large_dir)
    run_matcher_training(warehouse, packed_delivery_path(large_dir))
    (evaluation,) = rows_of(warehouse.read("city_matcher_evaluation"))
    assert evaluation["test_pairs"] >= 100
    assert evaluation["accuracy"] >= evaluation["baseline_accuracy"] + 0.025
    assert evaluation["recall"] >= 0.99

    scores = {
        (row["city_id"], row["code"]): row["score"]
        for row in rows_of(warehouse.read("city_match_scores"))
    }
    exact_matches = [
        row for row in model.suggest_city_matches() if row["distance"] == 0
    ]
    accepted = [
        scores.get((row["city_id"], row["code"]), 0) > 0.5 for row in exact_matches
    ]
    assert sum(accepted) >= 0.9 * len(accepted) > 0


def test_city_matcher_suggests_only_unassigned_codes_for_cities_without_a_code(
    spark, awkward_dir
):
    rows = rows_of(learn_city_matcher(spark, awkward_dir))
    model = ReferenceModel(awkward_dir)
    codes = {city["id"]: city[CODE] for city in model.cities}
    assert rows
    for row in rows:
        assert codes[row["city_id"]] is None and row["code"] not in codes.values()
        assert (row["uf"], row["official_name"], row["code"]) in model.entries()
        assert 0 <= row["score"] <= 1
    assert len({(row["city_id"], fold(row["official_name"])) for row in rows}) == len(
        rows
    )
    assert sorted(row["city_id"] for row in rows if row["is_best"]) == sorted(
        {r["city_id"] for r in rows}
    )
