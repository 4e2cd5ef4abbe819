"""Tests for column expressions on hand-picked and random text. All malformed JSON is synthetic."""

import uuid
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_keys, parse_json

from addrforge.functions import addresses, documents, geometry, text, times
from addrforge.functions.ids import stable_uuid
from addrforge.operators.streets import split_streets
from tests import models
from tests.support import evaluate, frame, to_sorted_tuples


def assert_maps(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, list(cases), expression), strict=True)) == cases
    )


def random_texts(fragments, count=2_000):
    rng = Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)]


@pytest.mark.parametrize(
    ("expression", "model"),
    [
        (text.strip, str.strip),
        (text.fold, models.fold),
        (text.parse_integer, models.integer),
    ],
)
def test_text_expressions_match_python_reference(spark, expression, model):
    texts = random_texts(" \t\n\xa0 ​+-0019١aÃçḈ̧İßøﬁ한😀")
    assert_maps(
        spark, expression, {None: None} | {value: model(value) for value in texts}
    )


def test_parse_integer_accepts_at_most_eighteen_digits(spark):
    assert_maps(
        spark,
        text.parse_integer,
        {"9" * 18: 10**18 - 1, "1" * 19: None, "1.0": None, "+7": 7},
    )


def test_postal_codes_are_padded_or_truncated_but_never_rejected(spark):
    cases = dict.fromkeys(["01310-100", "1310100", "013101009"], "01310100")
    assert_maps(
        spark,
        addresses.postal_code,
        cases | dict.fromkeys(["", "abc", "١", None], "00000000"),
    )


def test_only_known_flags_mark_row_inactive(spark):
    cases = {
        " NÃO\t": True,
        "F": True,
        "0": True,
        "": False,
        None: False,
        "2": False,
        "00": False,
    }
    assert_maps(spark, addresses.is_inactive, cases)


def test_seat_text_is_extracted_from_trailing_parentheses(spark):
    cases = {
        "X ( Oz ) \n": "Oz",
        "A (B) (C)": "C",
        "A (B (C)": "B (C",
        "X (Oz) Sul": None,
        "X ()": None,
    }
    assert_maps(spark, addresses.seat_text, cases)


def test_split_streets_matches_type_prefix_as_whole_word(spark):
    cases = {
        "RUA das Flores": ("Rua", "das Flores"),
        "Av. Central": ("Av.", "Central"),
        "Av - Central": ("Av", "Central"),
        "Av Central": ("", "Av Central"),
        "Av.Central": ("", "Av.Central"),
        "Viaduto Sul": ("", "Viaduto Sul"),
        "Rua": ("Rua", "Rua"),
        "Rua.": ("Rua", "Rua."),
        "Rua - - X": ("Rua", "- X"),
        "SÍTIO " + "x" * 300: ("Sítio", "x" * 255),
    }
    fragments = [
        "Rua",
        "via",
        "Vila",
        "AV",
        "Av.",
        "PRAÇA",
        "praca",
        "x",
        "😀",
        *" \t\xa0,.;-",
    ]
    cases = {
        street: models.split_street(street) for street in random_texts(fragments)
    } | cases
    actual = to_sorted_tuples(split_streets(frame(spark, zip(cases), "street string")))
    assert {
        street: (street_type, name) for street, street_type, name in actual
    } == cases


def test_trigrams_are_built_from_code_points(spark):
    assert_maps(
        spark, text.trigrams, {"ab": [], "aaaa": ["aaa"], "a😀\nb": ["a😀\n", "😀\nb"]}
    )


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    invalid_docs = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{}',
        '{"a":',
        "{'a':1}",
        "[{}]",
        "null",
        "",
        None,
    ]
    cases = {' {"a":null} ': ["a"], "{}": []} | dict.fromkeys(invalid_docs)
    assert_maps(spark, lambda doc: map_keys(documents.parse_object(doc)), cases)


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            documents.as_text,
            {'"a"': "a", "null": None, "true": "true", '{"a":[1]}': '{"a":[1]}'},
        ),
        (documents.as_boolean, {"false": False, '"true"': None, "1": None}),
        (
            documents.as_int,
            {"3": 3, "3.0": 3, "2.5": None, '"3"': None, "2147483648": None},
        ),
        (
            documents.json_type,
            {'"1"': "string", "1e3": "number", "null": "null", "[]": "array"},
        ),
        (
            documents.as_timestamp,
            {
                '"2026-03-08T02:30:00"': datetime(2026, 3, 8, 2, 30),
                '"2026-02-30T10:00:00"': None,
                '"2026-01-01T23:59:60"': None,
                '"2026-01-01 10:00:00"': None,
            },
        ),
    ],
)
def test_json_conversions_respect_source_type(spark, convert, cases):
    assert_maps(spark, lambda doc: convert(parse_json(doc)), cases)


def test_time_functions_ignore_session_time_zone(spark):
    def evaluate_on_timestamp(expression):
        return evaluate(
            spark,
            ["2026-03-08 02:37:59.5"],
            lambda col: expression(col.cast("timestamp_ntz")),
        )

    assert evaluate_on_timestamp(times.day_and_minute) == ["08/03/2026 02:37"]
    assert evaluate_on_timestamp(
        lambda timestamp: times.floor_to_minutes(timestamp, 10)
    ) == [datetime(2026, 3, 8, 2, 30)]


def test_stable_uuid_is_deterministic_per_name(spark):
    first, repeated, other = evaluate(
        spark, ["a", "a", "b"], lambda name: stable_uuid("roles", name)
    )
    assert first == repeated != other
    assert uuid.UUID(first).version == 8


def test_length_excludes_gaps_between_linestrings(spark):
    def compute_length_m(coordinates):
        geom = geometry.from_geojson(lit("MultiLineString"), parse_json(coordinates))
        return F.round(geometry.length_m(geom))

    cases = {
        "[[[0,0],[0,1]],[[50,50]],[[1,0],[2,0]]]": 222_390,
        "[[[0,0],[180,0]]]": 20_015_114,
    }
    assert_maps(spark, compute_length_m, cases | {"[]": 0, "[[0,0],[0,1]]": 0})
