"""Inspection and compaction of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from addrforge.plans.faces.spatial import CLUSTER_KEY, SPATIAL_FEATURES, as_geoparquet
from addrforge.sources.warehouse import Partitions, Warehouse


def run_show(
    warehouse: Warehouse, table: str, *, folder: str | None = None
) -> DataFrame:
    """Return a table, such as a job's report, and export it to ``folder`` as Parquet if given."""
    df = warehouse.read(table)
    if folder:
        df.write.parquet(folder)
    return df


def run_compaction(warehouse: Warehouse, table: str) -> None:
    """Compact a table that has been appended to or partitioned into a single Parquet folder.

    Spatial features remain GeoParquet, so GIS tools can open the folder as a single layer.
    """
    if len(warehouse.folders(table)) > 1:
        df = warehouse.read(table)
        compacted = (
            as_geoparquet(Partitions(df, CLUSTER_KEY))
            if table == SPATIAL_FEATURES
            else df
        )
        warehouse.commit({table: compacted})
