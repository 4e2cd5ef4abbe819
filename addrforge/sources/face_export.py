"""Write map features as one GeoJSON file per municipality."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    from_json,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from addrforge.functions import geometry
from addrforge.functions.documents import parse_object
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.sources import filesystem
from addrforge.sources.face_files import FILE_SUFFIX, filter_face_files
from addrforge.sources.scratch import checkpoint, new_scratch_path

# One feature per line; every feature line after the first starts with a comma.
_GEOJSON_HEADER = b'{"type":"FeatureCollection","features":[\n'
_FEATURE_SEPARATOR = b"\n,"
_GEOJSON_FOOTER = b"\n]}\n"


def _prepare_output_uri(spark: SparkSession, folder: str) -> str:
    """Create the folder and return the URI that tasks use to open it through Arrow."""
    filesystem.make_folder(spark, folder)
    return filesystem.arrow_uri(spark, folder)


def _make_part_writer(uri: str) -> Callable:
    """Return a function that writes a sorted partition as one part file per municipality."""

    def write_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = FileSystem.from_uri(uri)
        groups = (
            group for batch in batches for group in batch.groupby("code", sort=False)
        )
        parts = []
        for code, chunks in groupby(groups, itemgetter(0)):
            part_name, first_id = uuid.uuid4().hex, None
            with fs.open_output_stream(f"{folder}/{part_name}") as part:
                for _, chunk in chunks:
                    if first_id is None:
                        first_id = chunk["id"].iloc[0]
                    else:
                        part.write(_FEATURE_SEPARATOR)
                    part.write(_FEATURE_SEPARATOR.join(chunk["feature"]))
            parts.append((code, first_id, part_name))
        if parts:
            yield pd.DataFrame(parts, columns=["code", "first_id", "piece"])

    return write_parts


def _make_part_merger(parts_uri: str, target_uri: str) -> Callable:
    """Return a function that concatenates part files and moves each finished file into place."""

    def merge_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts_fs, parts_folder = FileSystem.from_uri(parts_uri)
        target_fs, target_folder = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_name, parts in zip(
                batch["file_name"], batch["pieces"], strict=True
            ):
                temp_path = f"{target_folder}/.{uuid.uuid4().hex}.draft"
                with target_fs.open_output_stream(temp_path) as file:
                    for index, part_name in enumerate(parts):
                        file.write(_FEATURE_SEPARATOR if index else _GEOJSON_HEADER)
                        with parts_fs.open_input_stream(
                            f"{parts_folder}/{part_name}"
                        ) as part:
                            shutil.copyfileobj(part, file)
                    file.write(_GEOJSON_FOOTER)
                target_fs.move(temp_path, f"{target_folder}/{file_name}")
            yield batch[["file_name"]]

    return merge_parts


def write_face_files(faces: DataFrame, folder: str) -> DataFrame:
    """Write the faces in id order, overwriting files of the same name. Return each ``file_name``.

    Features are sorted and serialized in equal-sized range partitions, so a large municipality is
    spread across many tasks; only concatenating its part files is sequential. A retried task
    writes its part files under new names, and each output file is published atomically.
    """
    spark = faces.sparkSession
    parts_uri = _prepare_output_uri(spark, new_scratch_path(spark, "pieces"))
    single_line_json = regexp_replace("properties", r"[\r\n]", " ")
    properties = when(
        parse_object("properties").isNotNull(), single_line_json
    ).otherwise("{}")
    feature = format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}',
        geometry.to_geojson(col("geom")),
        properties,
    )
    parts = (
        faces.repartitionByRange("municipality_code", "id")
        .sortWithinPartitions("municipality_code", "id")
        .select(
            col("municipality_code").alias("code"),
            "id",
            feature.cast("binary").alias("feature"),
        )
        .mapInPandas(
            _make_part_writer(parts_uri), "code bigint, first_id bigint, piece string"
        )
    )
    files = (
        parts.repartition(spark.sparkContext.defaultParallelism, "code")
        .groupBy("code")
        # A municipality has at most one part file per task.
        .agg(
            sort_array(collect_list(struct("first_id", "piece")))["piece"].alias(
                "pieces"
            )
        )
        .select(
            format_string(f"%07d{FILE_SUFFIX}", "code").alias("file_name"), "pieces"
        )
    )
    merge_parts = _make_part_merger(parts_uri, _prepare_output_uri(spark, folder))
    return checkpoint(files.mapInPandas(merge_parts, "file_name string"))


def read_exported_faces(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export folder as one row per feature, with its file, ``geom`` and ``is_first`` flag.

    Files are read line by line, so a large file is split across many tasks.
    """
    lines = spark.read.text(folder).selectExpr("_metadata.file_name AS path", "value")
    features = filter_face_files(lines).filter(
        col("value").rlike(r'^,?\{"type":"Feature",')
    )
    schema = "geometry struct<type:string, coordinates:variant>"
    geojson = from_json(regexp_replace("value", "^,", ""), schema)["geometry"]
    parsed = with_columns_no_pushdown(
        features, written=geojson, is_first=~col("value").startswith(",")
    )
    geom = geometry.from_geojson(col("written.type"), col("written.coordinates"))
    return with_columns_no_pushdown(parsed, geom=geom).select(
        "path", "municipality_code", "geom", "is_first"
    )
