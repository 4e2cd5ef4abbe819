"""Deterministic IDs that are stable across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_replace, sha2, to_json


def stable_uuid(namespace: str, *key_cols: Column) -> Column:
    """Generate a name-based UUID (RFC 9562 version 8) using SHA-256.

    The version digit prevents collisions with random, database-generated UUIDs.
    """
    name = to_json(array(lit(namespace), *[col.cast("string") for col in key_cols]))
    return regexp_replace(
        sha2(name, 256), r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
