"""Export stored street faces in the loader's input format."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from addrforge.errors import ConcurrentCommitError
from addrforge.functions import geometry
from addrforge.operators import cartography, faces
from addrforge.sources import filesystem
from addrforge.sources.face_export import read_exported_faces, write_face_files
from addrforge.sources.face_files import (
    EXPORT_MARKER,
    MAX_FILE_CODE,
    format_export_version,
    get_latest_export_version,
)
from addrforge.sources.scratch import new_scratch_path
from addrforge.sources.warehouse import Warehouse

_MIN_FILE_CODE = 1_000_000


def run_face_export(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write one GeoJSON file per municipality and return a summary of each file.

    Only valid point and line faces with a seven-digit municipality code are exported. Each run
    atomically publishes a new ``export=N`` subfolder, which supersedes all earlier versions when
    the folder is loaded. A municipality with no remaining faces therefore drops out of the export
    without any files being deleted.
    """
    exportable_faces = cartography.filter_valid_faces(
        warehouse.read("cartography_features")
    ).filter(
        col("municipality_code").between(_MIN_FILE_CODE, MAX_FILE_CODE)
        & col("geom.type").isin(*geometry.GEOMETRY_TYPES)
    )
    spark = warehouse.spark
    if not filesystem.exists(spark, f"{folder}/{EXPORT_MARKER}"):
        filesystem.create_file(spark, f"{folder}/{EXPORT_MARKER}", b"")
    version_path = f"{folder}/{format_export_version(get_latest_export_version(spark, folder) + 1)}"
    staging_path = f"{version_path}.{uuid.uuid4().hex}.draft"
    write_face_files(exportable_faces, staging_path)
    if not filesystem.rename(spark, staging_path, version_path):
        raise ConcurrentCommitError(f"another job has written {version_path}")

    return (
        read_exported_faces(spark, version_path)
        .select("*", *faces.position_summary(col("geom")))
        .groupBy("municipality_code", col("path").alias("file_name"))
        .agg(
            count("*").alias("features"),
            count_if(col("geom.type").isin(*geometry.LINE_TYPES)).alias(
                "line_features"
            ),
            F.sum("positions").alias("positions"),
            expr("max(if(is_first, first_lon, NULL)) AS first_lon"),
            expr("max(if(is_first, first_lat, NULL)) AS first_lat"),
        )
    )


def export_face_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the faces, then read back and summarize each municipality's GeoJSON file."""
    return run_face_export(Warehouse(spark, data_dir), new_scratch_path(spark, "faces"))
