"""Determine which exported rows can be loaded without violating constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, isnull, lit, size, when

from addrforge.catalog.model import Catalog
from addrforge.operators import constraints
from addrforge.operators.cascade import (
    find_cascaded_rows,
    collect_cleared_columns,
    nullify_cleared_fields,
)
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import stage

_ROW_KEY = ["table_name", "row_no"]


def _rejections(violations: DataFrame, outcome: str, reason_expr: str) -> DataFrame:
    """Return one row per violating record, with the minimum of ``reason_expr`` as its reason."""
    return violations.groupBy(*_ROW_KEY).agg(
        lit(outcome).alias("outcome"), F.min(expr(reason_expr)).alias("reason")
    )


def _find_unresolvable_references(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return references to rows that are not candidates or transitively require such a row."""
    references = stage(constraints.extract_references(candidates, catalog))
    missing = stage(
        constraints.filter_references_by_target(references, candidates, "left_anti")
    )
    direct_orphans = (
        missing.filter("cascades").select("row_no", "table_name", "id").distinct()
    )
    orphans = find_cascaded_rows(direct_orphans, catalog.names, references, catalog)
    return stage(
        missing.unionByName(
            constraints.filter_references_by_target(references, orphans)
        )
    )


def classify_records(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each record's ``outcome``, rejection ``reason`` and count of ``cleared`` references.

    A row is invalid if it fails row-level checks, a duplicate if it repeats the key of an earlier
    valid row, an orphan if a row it requires is not loaded, and loaded otherwise. In a loaded row's
    ``fields``, nullable references to rows that are not loaded are set to null. The records are
    read several times, so callers should stage them; the narrow validation results are staged here.
    """
    violations = constraints.record_violations(records, catalog)
    invalid = stage(_rejections(violations, "invalid", "column_name || ': ' || rule"))
    valid = records.join(invalid, "row_no", "left_anti")

    conflicts = constraints.unique_key_violations(valid, catalog).filter(
        "row_no > first_row"
    )
    duplicates = stage(
        _rejections(conflicts, "duplicate", "key_name || ': as in row ' || first_row")
    )

    dangling_refs = _find_unresolvable_references(
        valid.join(duplicates, "row_no", "left_anti"), catalog
    )
    orphans = _rejections(
        dangling_refs.filter("cascades"), "orphan", "column_name || ': not loaded'"
    )
    cleared = collect_cleared_columns(dangling_refs.filter("NOT cascades"), *_ROW_KEY)
    results = stage(
        union_all([invalid, duplicates, orphans]).join(cleared, _ROW_KEY, "full")
    )
    joined = records.join(results, _ROW_KEY, "left")
    return joined.withColumn(
        "cleared", when(isnull("outcome"), col("cleared"))
    ).withColumns(
        {
            "fields": coalesce(nullify_cleared_fields(col("fields")), "fields"),
            "outcome": coalesce("outcome", lit("loaded")),
            "cleared": size(coalesce("cleared", array())),
        }
    )
