"""Database-style constraints, implemented as batch checks over whole tables.

Every check takes records (see :mod:`addrforge.operators.records`) and a catalog. The catalog is
embedded in the query plan as a single map literal keyed by table name, so each check scans all
tables in one pass and its plan does not grow with the number of tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    transform,
    trim,
    when,
)

from addrforge.catalog.model import Catalog, Field
from addrforge.functions import documents
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.operators.records import field_text, filter_well_formed
from addrforge.sources.scratch import checkpoint

_SPEC_TYPE = """struct<
    name:string, kind:string, nullable:boolean, has_default:boolean, width:int, bound:double,
    allowed:array<string>, rule:string, other:string, target:string>"""


def _field_spec(field: Field) -> dict:
    return {
        "name": field.name,
        "kind": field.kind,
        "nullable": field.nullable,
        "has_default": field.default is not None,
        "width": field.width,
        "bound": field.precision and 10 ** (field.precision - field.scale),
        "allowed": field.allowed,
        "rule": field.rule and field.rule.name,
        "other": field.other,
        "target": field.target,
    }


def _array_for_table(by_table: dict[str, list], element_type: str) -> Column:
    """Look up the array for each record's ``table_name``."""
    return documents.typed_literal(by_table, f"map<string,array<{element_type}>>")[
        col("table_name")
    ]


def _identity_columns(records: DataFrame) -> list[str]:
    """Return the columns that identify a record. Every check includes them in its output."""
    return [name for name in records.columns if name not in ("doc", "fields")]


def _explode_fields(
    records: DataFrame, catalog: Catalog, predicate: Callable[[Field], object]
) -> DataFrame:
    """Explode well-formed records to one row (``spec``, ``raw``, ``value``) per matching field."""
    return _explode_specs(filter_well_formed(records), _field_specs(catalog, predicate))


def _explode_all_fields(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Like :func:`_explode_fields`, but for the id and every field.

    A malformed record yields a single ``doc`` row.
    """
    doc_spec, id_spec = (
        documents.typed_literal([_field_spec(Field(name))], f"array<{_SPEC_TYPE}>")
        for name in ("doc", "id")
    )
    specs = when(isnull("fields"), doc_spec).otherwise(
        concat(id_spec, _field_specs(catalog, bool))
    )
    return _explode_specs(records, specs).withColumn(
        "value", expr("if(spec.name = 'id', id, value)")
    )


def _field_specs(catalog: Catalog, predicate: Callable[[Field], object]) -> Column:
    specs = {
        table.name: [_field_spec(f) for f in table.fields if predicate(f)]
        for table in catalog
    }
    return _array_for_table(specs, _SPEC_TYPE)


def _explode_specs(records: DataFrame, specs: Column) -> DataFrame:
    name = col("spec.name")
    return records.withColumn("spec", explode(specs)).withColumns(
        {"column_name": name, "raw": col("fields")[name], "value": field_text(name)}
    )


def _column_rule() -> Column:
    raw, kind = col("raw"), col("spec.kind")
    has_valid_type = (
        when(kind == "bool", documents.as_boolean(raw).isNotNull())
        .when(kind == "int", documents.as_int(raw).isNotNull())
        .when(kind == "decimal", F.abs(documents.as_number(raw)) < col("spec.bound"))
        .when(kind == "timestamp", documents.as_timestamp(raw).isNotNull())
        .otherwise(True)
    )
    is_null_allowed = expr(
        "spec.nullable OR spec.has_default AND NOT map_contains_key(fields, spec.name)"
    )
    return (
        when(isnull("fields"), "broken")
        .when(isnull("value"), when(~is_null_allowed, "required"))
        .when(length("value") > col("spec.width"), "too_long")
        .when(~has_valid_type.eqNullSafe(True), "bad_type")
    )


def _domain_rule() -> Column:
    return expr("if(NOT array_contains(spec.allowed, value), 'domain', NULL)")


def _row_rule(catalog: Catalog) -> Column:
    rules = {
        f.rule.name: f.rule.condition
        for table in catalog
        for f in table.fields
        if f.rule
    }
    violations = [
        when((col("spec.rule") == name) & ~expr(condition), name)
        for name, condition in rules.items()
    ]
    return when(isnotnull("spec.rule"), coalesce(*violations, lit(None).cast("string")))


def _apply_rules(
    field_rows: DataFrame, identity_columns: list[str], *rules: Column
) -> DataFrame:
    return (
        field_rows.withColumn("other", field_text(col("spec.other")))
        .select(
            *identity_columns,
            "column_name",
            "value",
            explode(array(*rules)).alias("rule"),
        )
        .filter("rule IS NOT NULL")
    )


def column_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find malformed records, missing required values, over-long strings and type mismatches."""
    return _apply_rules(
        _explode_all_fields(records, catalog),
        _identity_columns(records),
        _column_rule(),
    )


def domain_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find values that are not among their field's allowed values."""
    field_rows = _explode_fields(records, catalog, lambda field: field.allowed)
    return _apply_rules(field_rows, _identity_columns(records), _domain_rule())


def rule_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find fields whose declared rule evaluates to false for their row."""
    field_rows = _explode_fields(records, catalog, lambda field: field.rule)
    return _apply_rules(field_rows, _identity_columns(records), _row_rule(catalog))


def record_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Run the three record-level checks (column, domain and rule) in one pass."""
    rules = [_column_rule(), _domain_rule(), _row_rule(catalog)]
    return _apply_rules(
        _explode_all_fields(records, catalog), _identity_columns(records), *rules
    )


def unique_key_violations(
    records: DataFrame, catalog: Catalog, order_by: str = "row_no"
) -> DataFrame:
    """Return one row per record and violated unique key. Keys containing nulls are ignored.

    ``sharing_rows`` counts the duplicates and ``first_row`` is their lowest ``order_by`` value.
    """
    keys_by_table = {
        table.name: [
            {"key_name": key.name, "names": key.fields, "if_filled": key.if_filled}
            for key in table.keys
        ]
        for table in catalog
    }
    key_type = "struct<key_name:string, names:array<string>, if_filled:string>"
    values = transform(
        "names", lambda n: when(n == "id", col("id")).otherwise(field_text(n))
    )
    key_applies = isnull("if_filled") | (trim(field_text(col("if_filled"))) != "")
    non_null_keys = F.filter(
        array(values), lambda key: forall(key, lambda v: v.isNotNull())
    )
    group_keys = ["table_name", "key_name", "key_values"]
    key_rows = checkpoint(
        filter_well_formed(records)
        .select("*", inline(_array_for_table(keys_by_table, key_type)))
        .filter(key_applies)
        .select(
            *_identity_columns(records),
            "key_name",
            explode(non_null_keys).alias("key_values"),
        )
    )
    duplicate_keys = (
        key_rows.groupBy(*group_keys)
        .agg(count("*").alias("sharing_rows"), F.min(order_by).alias("first_row"))
        .filter("sharing_rows > 1")
    )
    return lookup_join(key_rows, duplicate_keys, group_keys, "inner")


def extract_references(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return non-null references with ``column_name``, ``target``, ``target_id``, ``cascades``."""
    return (
        _explode_fields(records, catalog, lambda field: field.target)
        .filter("value IS NOT NULL")
        .selectExpr(
            *_identity_columns(records),
            "column_name",
            "spec.target",
            "value AS target_id",
            "NOT spec.nullable AS cascades",
        )
    )


def filter_references_by_target(
    references: DataFrame, targets: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep references to ``targets`` (``table_name``, ``id``), or drop them with ``left_anti``."""
    target_keys = targets.selectExpr(
        "table_name AS target", "id AS target_id"
    ).distinct()
    return lookup_join(references, target_keys, ["target", "target_id"], how)


def find_orphan_references(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Find references that match no well-formed record in their target table."""
    target_tables = sorted(
        {field.target for table in catalog for field in table.fields if field.target}
    )
    parents = filter_well_formed(records).filter(col("table_name").isin(target_tables))
    return filter_references_by_target(
        extract_references(records, catalog), parents, "left_anti"
    )


def all_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Run every check and return one report. The records must have a ``row_key`` column.

    ``value`` is the field's text. It is null for malformed records, missing values, type mismatches
    and unique key violations.
    """
    key_columns = ["table_name", "row_key"]
    value_expr = "if(rule IN ('broken', 'required', 'bad_type'), NULL, value) AS value"
    reports = [
        record_violations(records, catalog).selectExpr(
            *key_columns, "column_name", "rule", value_expr
        ),
        unique_key_violations(records, catalog, "row_key").selectExpr(
            *key_columns, "key_name AS column_name", "'unique' AS rule"
        ),
        find_orphan_references(records, catalog).selectExpr(
            *key_columns, "column_name", "'orphan' AS rule", "target_id AS value"
        ),
    ]
    return union_all(reports).distinct()
