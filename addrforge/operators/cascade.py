"""Cascading deletes: remove rows and their dependents, and set nullable foreign keys to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    create_map,
    isnotnull,
    lit,
    map_concat,
    map_from_arrays,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from addrforge.catalog.model import Catalog, Table
from addrforge.functions.documents import parse_object, merge_members
from addrforge.operators import constraints
from addrforge.operators.bloom import split_by_bloom_filter
from addrforge.operators.checks import find_duplicate_keys
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.operators.records import parse_export, filter_well_formed
from addrforge.sources.scratch import stage

_ROW_KEY = ["row_no", "table_name", "id"]


def find_cascaded_rows(
    seeds: DataFrame,
    seed_tables: Iterable[str],
    references: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Return ``seeds`` (rows of ``seed_tables``) and all their dependents via ``references``.

    ``depth`` is the shortest path length from a seed; ``column_name`` and ``target_id`` identify
    the last reference on that path. Tables are visited in topological order, so the number of
    passes depends on the catalog rather than the data. Only keys are carried between passes.
    """
    seed_rows = stage(
        seeds.selectExpr(
            *_ROW_KEY, "0 AS depth", "'id' AS column_name", "id AS target_id"
        )
    )
    visited = [seed_rows]
    for level in catalog.cascade_levels(seed_tables):
        parents = (
            union_all(visited)
            .groupBy(col("table_name").alias("target"), col("id").alias("target_id"))
            .agg((F.min("depth") + 1).alias("depth"))
        )
        children = references.filter(col("cascades") & col("table_name").isin(level))
        dependents = (
            lookup_join(children, parents, ["target", "target_id"], "inner")
            .groupBy(*_ROW_KEY)
            .agg(F.min(struct("depth", "column_name", "target_id")).alias("cause"))
            .select(*_ROW_KEY, "cause.*")
        )
        if set(level) & set(seed_tables):
            dependents = dependents.join(seed_rows, "row_no", "left_anti")
        visited.append(stage(dependents))
    return union_all(visited)


@dataclass(frozen=True)
class DeletionPlan:
    """The ``deleted`` rows (see :func:`find_cascaded_rows`) and foreign key ``links`` in ``scope``."""

    scope: Catalog
    links: DataFrame
    deleted: DataFrame

    @cached_property
    def cleared(self) -> DataFrame:
        """Non-cascading references from remaining rows to deleted rows."""
        dangling_refs = constraints.filter_references_by_target(
            self.links.filter("NOT cascades"), self.deleted
        )
        return stage(dangling_refs.join(self.deleted, "row_no", "left_anti"))


def plan_deletion(
    app_rows: DataFrame, catalog: Catalog, delete_conditions: Mapping[str, Column]
) -> DeletionPlan:
    """Plan a cascading delete of the records that match each table's condition.

    Only tables that could be affected are parsed, and only such references are staged.
    """
    scope = catalog.affected_by(delete_conditions)
    records = filter_well_formed(parse_export(app_rows, scope))
    references = stage(constraints.extract_references(records, scope))
    seeds = union_all(
        records.filter((col("table_name") == name) & condition)
        for name, condition in delete_conditions.items()
    )
    return DeletionPlan(
        scope,
        references,
        find_cascaded_rows(seeds, list(delete_conditions), references, scope),
    )


def collect_cleared_columns(references: DataFrame, *row_key: str) -> DataFrame:
    """Collect each row's foreign key column names as ``cleared``. The schema bounds its size."""
    return references.groupBy(*row_key).agg(
        sort_array(collect_set("column_name")).alias("cleared")
    )


def nullify_cleared_fields(
    fields: Column, extra_members: Column | None = None
) -> Column:
    """Set the fields listed in ``cleared`` to null. Return null if ``cleared`` is null."""
    updates = map_from_arrays(
        "cleared", transform("cleared", lambda _: parse_json(lit("null")))
    )
    if extra_members is not None:
        updates = coalesce(map_concat(updates, extra_members), updates)
    return when(isnotnull("cleared"), merge_members(fields, updates))


def apply_deletion(
    app_rows: DataFrame, plan: DeletionPlan, catalog: Catalog, as_of: datetime
) -> DataFrame:
    """Drop deleted rows from the export, nullify references to them and refresh ``updated_at``.

    A Bloom filter on the affected rows lets nearly all other rows bypass the joins and shuffle.
    """
    updated_at = lit(as_of.isoformat("T", "seconds")).cast("variant")
    tracks_updates = col("table_name").isin(
        [table.name for table in catalog if table.tracks_updates]
    )
    timestamp_update = when(tracks_updates, create_map(lit("updated_at"), updated_at))
    affected = plan.deleted.select("row_no").union(plan.cleared.select("row_no"))
    candidates, unaffected = split_by_bloom_filter(app_rows, affected)
    return unaffected.unionByName(
        candidates.join(plan.deleted, "row_no", "left_anti")
        .join(collect_cleared_columns(plan.cleared, "row_no"), "row_no", "left")
        .withColumn(
            "doc",
            coalesce(
                to_json(nullify_cleared_fields(parse_object("doc"), timestamp_update)),
                "doc",
            ),
        )
        .drop("cleared")
    )


def find_dangling_references(app_rows: DataFrame, plan: DeletionPlan) -> DataFrame:
    """Return references in an export that still point to deleted rows. There should be none."""
    references = constraints.extract_references(
        parse_export(app_rows, plan.scope), plan.scope
    )
    return constraints.filter_references_by_target(references, plan.deleted)


def clear_references(
    df: DataFrame, table: Table, deleted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a typed table by ``id`` and nullify its nullable foreign keys to deleted rows.

    Also return the number of ``cleared`` references per affected id. Affected and duplicate ids
    are found using only the id and foreign key columns. Full rows are shuffled once, and only if
    they pass a Bloom filter on those ids.
    """
    targets = {
        field.name: field.target
        for field in table.fields
        if field.target and field.nullable
    }
    stack_args = ", ".join(
        f"'{name}', '{target}', {name}" for name, target in targets.items()
    )
    references = df.selectExpr(
        "id", f"stack({len(targets)}, {stack_args}) AS (column_name, target, target_id)"
    )
    affected = stage(
        collect_cleared_columns(
            constraints.filter_references_by_target(references, deleted), "id"
        )
    )
    cleared = coalesce("cleared", array())
    updates = {
        name: when(~array_contains(cleared, name), col(name)) for name in targets
    }
    duplicate_ids = stage(find_duplicate_keys(df, ["id"]).select("id"))
    candidates, unaffected = split_by_bloom_filter(
        df, affected.select("id").union(duplicate_ids)
    )
    updated = (
        candidates.dropDuplicates(["id"])
        .join(affected, "id", "left")
        .withColumns(updates)
    )
    return (
        unaffected.union(updated.select(*df.columns)),
        affected.withColumn("cleared", size("cleared")),
    )
