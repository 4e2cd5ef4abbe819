"""Expressions for semi-structured JSON stored as Spark variants."""

from __future__ import annotations

import json
import secrets
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    octet_length,
    raise_error,
    regexp_substr,
    schema_of_variant,
    size,
    substring,
    try_element_at,
    when,
)

# ``from_json`` options that accept only standard JSON and lift the string length limit.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_SENTINEL = secrets.token_hex(8)
# A variant is limited to 128 MB and can be nearly four times the size of its JSON text.
SAFE_PARSE_BYTES = 32 << 20


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def parse_json_as(text: Column | str, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless it is exactly one value of that type.

    Spark ignores anything after the first JSON value, so the text is wrapped in an array between
    two random sentinel keys. Trailing content then either makes the wrapper malformed or appears
    in it as extra elements or keys.
    """
    prefix = f'{{"frame":{{"<{_SENTINEL}":['
    suffix = f'],"{_SENTINEL}>":[]}}}}'
    schema = f"frame map<string, array<{data_type}>>, _corrupt_record string"
    wrapper = from_json(concat(lit(prefix), text, lit(suffix)), schema, STRICT_JSON)

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["_corrupt_record"].isNull()
            & (map_keys(parsed["frame"]) == lit([f"<{_SENTINEL}", f"{_SENTINEL}>"]))
            & (size(parsed["frame"][f"<{_SENTINEL}"]) == 1)
        )

    return get(get(F.filter(array(wrapper), is_valid), 0)["frame"][f"<{_SENTINEL}"], 0)


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object as ``map<string,variant>``, returning null for any other input.

    Large input that fails to parse as a variant is rescanned without materializing its fields.
    If it is a well-formed object, it exceeded the variant size limit. This raises an error so
    that oversized objects are never mistaken for malformed JSON.
    """
    is_object = parse_json_as(text, f"struct<`{_SENTINEL}`: variant>").isNotNull()
    error = raise_error("a well-formed JSON object is too large for a variant")
    size_guard = when(
        (octet_length(text) > SAFE_PARSE_BYTES) & is_object, error.cast("variant")
    )
    return coalesce(parse_json_as(text, "variant"), size_guard).try_cast(
        "map<string,variant>"
    )


def as_text(value: Column) -> Column:
    """Return strings unchanged, JSON null as null, and any other value as JSON text."""
    return value.try_cast("string")


def json_type(value: Column) -> Column:
    """Return the JSON type name (string, number, boolean, null, array, object); null if missing."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    schema_prefix = substring(schema_of_variant(value), 1, 3)
    type_name = try_element_at(
        typed_literal(type_names, "map<string,string>"), schema_prefix
    )
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_number(value: Column, data_type: str = "double") -> Column:
    """Return the value if it is a JSON number that fits ``data_type``, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast(data_type))


def as_int(value: Column) -> Column:
    """Return the value if it is an integral JSON number that fits in 32 bits, otherwise null."""
    return when(as_number(value) % 1 == 0, value.try_cast("int"))


def as_timestamp(value: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` timestamp, returning null if it is malformed or invalid."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
    return regexp_substr(as_text(value), lit(pattern)).try_cast("timestamp_ntz")


def merge_members(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    unchanged = map_filter(base, lambda key, _: ~map_contains_key(overrides, key))
    return map_concat(unchanged, overrides)
