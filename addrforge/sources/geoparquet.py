"""Write GeoParquet for GIS tools. Spark's built-in writer cannot add the required metadata."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from addrforge.functions.geometry import WGS84_SRID
from addrforge.sources import filesystem

_TEMP_FILE_SCHEMA = "subfolder string, name string"

# WGS 84 in PROJJSON. GeoParquet stores longitude first, regardless of the CRS axis order.
_WGS84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": WGS84_SRID},
}


def _build_geoparquet_schema(
    rows: DataFrame, geometry: str, documents: Sequence[str]
) -> pa.Schema:
    column_metadata = {"encoding": "WKB", "geometry_types": [], "crs": _WGS84}
    geo_metadata = {
        "version": "1.1.0",
        "primary_column": geometry,
        "columns": {geometry: column_metadata},
    }
    arrow_schema = to_arrow_schema(rows.schema.toNullable())
    fields = [
        field.with_type(pa.json_()) if field.name in documents else field
        for field in arrow_schema
    ]
    return pa.schema(fields, metadata={"geo": json.dumps(geo_metadata)})


def _split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of ``column`` changes."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
        yield from (
            batch[start:end]
            for start, end in zip([0, *run_ends], run_ends, strict=False)
        )


def write_geoparquet(
    rows: DataFrame,
    folder: str,
    partition_by: str,
    geometry: str,
    documents: Sequence[str] = (),
) -> None:
    """Write GeoParquet to a new folder, with WKB ``geometry`` and JSON ``documents`` columns.

    Output is partitioned Hive-style by the numeric ``partition_by`` column. Tasks write hidden
    temporary files, and the driver renames only those from the attempts that Spark accepts, so
    failed, retried or speculative attempts cannot produce duplicate rows.
    """
    filesystem.make_folder(rows.sparkSession, folder)
    uri = filesystem.arrow_uri(rows.sparkSession, folder)
    schema = _build_geoparquet_schema(rows.drop(partition_by), geometry, documents)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        split_batches = _split_batches_by_column(batches, partition_by)
        for partition_value, group in groupby(
            split_batches, lambda batch: batch[partition_by][0].as_py()
        ):
            subfolder = f"{base_path}/{partition_by}={partition_value}"
            name = f"part-{uuid.uuid4().hex}.parquet"
            fs.create_dir(subfolder)
            with pq.ParquetWriter(
                f"{subfolder}/.{name}", schema, filesystem=fs
            ) as writer:
                for batch in group:
                    writer.write_batch(batch.select(schema.names).cast(schema))
            yield pa.record_batch({"subfolder": [subfolder], "name": [name]})

    # Only one row per file is collected to the driver.
    temp_files = (
        rows.sortWithinPartitions(partition_by)
        .mapInArrow(write_partition, _TEMP_FILE_SCHEMA)
        .collect()
    )
    fs, _ = FileSystem.from_uri(uri)
    for subfolder, name in temp_files:
        fs.move(f"{subfolder}/.{name}", f"{subfolder}/{name}")
