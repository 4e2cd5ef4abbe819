"""Cluster story entities using the graph of their relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    min_by,
)

from addrforge.catalog.tables import EXPORT_CATALOG
from addrforge.operators.graph import connected_components
from addrforge.operators.joins import lookup_join
from addrforge.operators.records import exported_table
from addrforge.sources.scratch import checkpoint


def entity_clusters(app_rows: DataFrame) -> DataFrame:
    """Return each entity's degree and the id, size and project count of its connected component."""
    nodes = checkpoint(
        exported_table(app_rows, EXPORT_CATALOG["entities"], "project_id")
        .filter("id IS NOT NULL")
        .groupBy(col("id").alias("node"))
        .agg(min_by("project_id", "row_no").alias("project_id"))
    )
    endpoints = ("source_entity_id", "target_entity_id")
    edges = (
        exported_table(app_rows, EXPORT_CATALOG["entity_relations"], *endpoints)
        .filter("source_entity_id != target_entity_id")
        .select(least(*endpoints).alias("src"), greatest(*endpoints).alias("dst"))
    )
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, nodes.select(col("node").alias(endpoint)), endpoint, "inner"
        )
    edges = checkpoint(edges.distinct())

    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    members = checkpoint(
        nodes.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("component_id"),
        count("*").alias("component_size"),
        count_distinct("project_id").alias("component_projects"),
    )
    return lookup_join(members, clusters, "component").selectExpr(
        "node AS entity_id", "coalesce(count, 0) AS neighbors", *clusters.columns[1:]
    )
