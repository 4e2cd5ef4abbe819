"""Resolve which company owns each of the service's rows by following required foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from addrforge.catalog.model import Catalog
from addrforge.operators import constraints
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.operators.records import filter_well_formed
from addrforge.sources.scratch import stage

ROW = ["table_name", "row_no"]


def _resolve_owners(records: DataFrame, catalog: Catalog, root: str) -> DataFrame:
    """Return one row per record and distinct ``owner``, propagated level by level from ``root``."""
    root_rows = (
        filter_well_formed(records)
        .filter(col("table_name") == root)
        .dropna(subset="id")
    )
    owners_by_level = [stage(root_rows.selectExpr(*ROW, "id", "id AS owner"))]
    references = stage(
        constraints.extract_references(records, catalog.affected_by([root])).filter(
            "cascades"
        )
    )
    for level in catalog.cascade_levels([root]):
        parent_tables = {
            f.target for name in level for f in catalog[name].fields if f.cascades
        }
        parents = union_all(owners_by_level).filter(
            col("table_name").isin(sorted(parent_tables))
        )
        parents = parents.selectExpr("table_name AS target", "id AS target_id", "owner")
        children = references.filter(col("table_name").isin(level))
        matched = lookup_join(
            children, parents.distinct(), ["target", "target_id"], "inner"
        )
        owners_by_level.append(stage(matched.select(*ROW, "id", "owner").distinct()))
    return union_all(owners_by_level)


def with_owners(records: DataFrame, catalog: Catalog, root: str) -> DataFrame:
    """Add ``owners`` (the number of ``root`` rows a record depends on), ``outcome`` and ``owner``.

    The outcome is ``owned`` for one owner and ``mixed`` for several. With none it is ``orphan``, or
    ``shared`` if the table cannot have owners. A record that is not a JSON object is ``broken``.

    The records are scanned to extract their references, and again for one join. That join shuffles
    ``fields`` only if the column is used downstream.
    """
    owner_counts = _resolve_owners(records, catalog, root).groupBy(*ROW)
    owner_counts = owner_counts.agg(
        count("*").alias("owners"), F.min("owner").alias("owner")
    )
    ownable_tables = [
        root,
        *(name for level in catalog.cascade_levels([root]) for name in level),
    ]
    num_owners = zeroifnull("owners")
    outcome = (
        when(col("is_broken"), "broken")
        .when(num_owners == 1, "owned")
        .when(num_owners > 1, "mixed")
        .when(col("table_name").isin(ownable_tables), "orphan")
        .otherwise("shared")
    )
    joined = records.withColumn("is_broken", isnull("fields")).join(
        owner_counts, ROW, "left"
    )
    return joined.withColumns(
        {
            "outcome": outcome,
            "owners": num_owners,
            "owner": when(num_owners == 1, col("owner")),
        }
    ).drop("is_broken")
