"""Represent rows from multiple tables as records in one DataFrame, with ``fields`` as a map.

A record has ``table_name``, ``id`` and ``fields`` (``map<string,variant>``), which is null if the
row is *malformed*. An omitted field is missing from the map, whereas a JSON null is a value in it.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    is_variant_null,
    lit,
    to_json,
    when,
)

from addrforge.catalog.model import NOW, Catalog, Field, Table
from addrforge.functions import documents
from addrforge.functions.ids import stable_uuid
from addrforge.functions.times import format_iso_seconds, timestamp
from addrforge.operators.barrier import with_columns_no_pushdown


def parse_export(app_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse the exported rows of the catalog's tables into records, including malformed rows."""
    catalog_rows = app_rows.filter(col("table_name").isin(catalog.names))
    return with_columns_no_pushdown(catalog_rows, fields=documents.parse_object("doc"))


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose document is a JSON object."""
    return records.filter("fields IS NOT NULL")


def from_typed(df: DataFrame, table: Table) -> DataFrame:
    """Convert a table with typed columns to records, using its id as ``row_key``."""

    def to_variant(field: Field) -> Column:
        column = col(field.name)
        return (
            format_iso_seconds(column) if field.kind == "timestamp" else column
        ).cast("variant")

    map_args = [
        arg for field in table.fields for arg in (lit(field.name), to_variant(field))
    ]
    return df.select(
        lit(table.name).alias("table_name"),
        col("id").cast("string").alias("row_key"),
        col("id").cast("string").alias("id"),
        create_map(*map_args).alias("fields"),
    )


def with_row_key(records: DataFrame) -> DataFrame:
    """Project exported records to the :func:`from_typed` schema, with ``row_no`` as ``row_key``."""
    return records.selectExpr("table_name", "string(row_no) AS row_key", "id", "fields")


def field_text(name: Column | str) -> Column:
    """Return a record's field as text, or null if it is omitted or JSON null."""
    return documents.as_text(col("fields")[name])


def exported_table(app_rows: DataFrame, table: Table, *fields: str) -> DataFrame:
    """Return a table's well-formed rows with ``row_no``, ``id`` and the given fields as text."""
    records = filter_well_formed(parse_export(app_rows, Catalog([table])))
    return records.select(
        "row_no", "id", *[field_text(name).alias(name) for name in fields]
    )


def _cast_decimal(value: Column, field: Field, data_type: str) -> Column:
    """Cast to decimal, truncating toward zero if rounding an in-range value would overflow."""
    bound = 10 ** (field.precision - field.scale)
    number = documents.as_number(value)
    max_value = lit(Decimal(bound) - Decimal(1).scaleb(-field.scale))
    clamped = when(
        F.abs(number) < bound, when(number < 0, -max_value).otherwise(max_value)
    )
    return coalesce(documents.as_number(value, data_type), clamped.cast(data_type))


def _cast_field(field: Field, as_of: datetime) -> Column:
    value = col("fields")[field.name]
    if field.kind == "decimal":
        data_type = f"decimal({field.precision},{field.scale})"
        typed_value = _cast_decimal(value, field, data_type)
    else:
        data_type, convert = _CONVERSIONS[field.kind]
        typed_value = convert(value)
    if field.default is not None:
        is_now = field.kind == "timestamp" and field.default == NOW
        default = timestamp(as_of) if is_now else lit(field.default).cast(data_type)
        typed_value = when(value.isNull(), default).otherwise(typed_value)
    return typed_value.alias(field.name)


def _json_text(value: Column) -> Column:
    return when(~is_variant_null(value), to_json(value))


_CONVERSIONS = {
    "text": ("string", documents.as_text),
    "json": ("string", _json_text),
    "bool": ("boolean", documents.as_boolean),
    "int": ("int", documents.as_int),
    "timestamp": ("timestamp_ntz", documents.as_timestamp),
}


def to_typed(
    records: DataFrame, table: Table, as_of: datetime, *keep_cols: str
) -> DataFrame:
    """Return a table's well-formed records as ``keep_cols`` followed by a typed column per field.

    Defaults apply only to omitted fields; explicit nulls are preserved. Values of the wrong type
    become null. A missing id is derived from the row number, so it is stable across reruns.
    """
    generated_id = stable_uuid(table.name, col("row_no"), col("doc"))
    return filter_well_formed(records.filter(col("table_name") == table.name)).select(
        *keep_cols,
        coalesce("id", generated_id).alias("id"),
        *[_cast_field(field, as_of) for field in table.fields],
    )
