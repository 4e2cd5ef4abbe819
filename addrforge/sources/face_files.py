"""Read street-face GeoJSON: one FeatureCollection per municipality, one feature per block side."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat_ws,
    create_map,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    to_json,
    try_variant_get,
    upper,
    when,
)

from addrforge.functions import geometry
from addrforge.functions.documents import as_text, merge_members
from addrforge.functions.text import strip_to_empty
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.sources import filesystem
from addrforge.sources.delivery import list_section_files, resolve_section_folder
from addrforge.sources.json_arrays import explode_json_arrays

FILE_SUFFIX = "_faces_de_logradouros_2022.json"
MAX_FILE_CODE = 9_999_999
# Marker file written next to the export versions. Without it, they are treated as ordinary folders.
EXPORT_MARKER = "_FACE_EXPORT"

# The properties that identify a face (sector, block, side) and name it (type, title, name).
KEY_PROPERTIES = ("CD_SETOR", "CD_QUADRA", "CD_FACE")
NAME_PROPERTIES = ("NM_TIP_LOG", "NM_TIT_LOG", "NM_LOG")
CODE_PROPERTY = "ibge_municipality_code"
KEY_WIDTH = 255
NAME_WIDTH = 500

_FILE_NAME_PATTERN = rf"(?i)(?:\A|/)([0-9]{{7}})\Q{FILE_SUFFIX}\E\z"
_EXPORT_VERSION_PATTERN = "export=([0-9]{8})"

# JSON values that are treated as empty.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def extract_municipality_code(path: Column | str) -> Column:
    """Extract the municipality code from a face file name, or null for any other file."""
    return nullif(regexp_extract(path, _FILE_NAME_PATTERN, 1), lit("")).cast("bigint")


def filter_face_files(files_df: DataFrame) -> DataFrame:
    """Keep files that match the face file name pattern and add their ``municipality_code``."""
    with_code_df = files_df.withColumn(
        "municipality_code", extract_municipality_code("path")
    )
    return with_code_df.filter("municipality_code IS NOT NULL")


def format_export_version(version: int) -> str:
    """Return the subfolder name for an export version."""
    return f"export={version:08d}"


def get_latest_export_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version number in an export folder, or 0 if there is none."""
    matches = (
        re.fullmatch(_EXPORT_VERSION_PATTERN, name)
        for name in filesystem.list_names(spark, folder)
    )
    return max((int(match[1]) for match in matches if match), default=0)


def list_face_files(
    spark: SparkSession, root: str, ufs: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Recursively list the face files in a delivery.

    ``ufs`` keeps files whose path has a folder named after one of those states. ``limit`` then
    keeps the first files in path order, for trial runs.

    If the folder contains the export marker, older and uncommitted export versions are skipped.
    Everything else in the folder is listed as usual.
    """
    folder = resolve_section_folder(spark, root, "faces")
    folder_filter = None
    if filesystem.exists(spark, f"{folder}/{EXPORT_MARKER}"):
        is_latest = (
            col("path")
            == f"faces/{format_export_version(get_latest_export_version(spark, folder))}/"
        )
        folder_filter = is_latest | ~col("path").rlike(
            rf"\Afaces/{_EXPORT_VERSION_PATTERN}(\.\w+\.draft)?/\z"
        )
    files_df = filter_face_files(
        list_section_files(spark, root, "faces", folder_filter)
    )
    if ufs:
        requested_ufs = lit([uf.upper() for uf in ufs])
        files_df = files_df.filter(
            arrays_overlap(split(upper("path"), "/"), requested_ufs)
        )
    if limit:
        last_path = (
            files_df.select("path")
            .orderBy("path")
            .limit(limit)
            .agg(F.max("path"))
            .head()[0]
        )
        files_df = files_df.filter(col("path") <= last_path)
    return files_df


def mark_unknown_cities(files_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Set ``problem`` to unknown_city on files that match no city, so they are not parsed."""
    city_codes_df = cities_df.selectExpr(
        "ibge_municipality_code AS municipality_code", "true AS held"
    )
    # Broadcast to avoid shuffling file contents. Seven-digit file codes bound the broadcast size.
    city_codes_df = broadcast(
        city_codes_df.filter(
            col("municipality_code").between(0, MAX_FILE_CODE)
        ).distinct()
    )
    joined_df = files_df.join(city_codes_df, "municipality_code", "left")
    return joined_df.withColumn("problem", when(isnull("held"), "unknown_city")).drop(
        "held"
    )


def _property_text(name: str) -> Column:
    value = col("members")[name]
    return when(to_json(value).isin(*_FALSY_JSON_VALUES), "").otherwise(
        strip_to_empty(as_text(value))
    )


def scan_elements(files_df: DataFrame) -> DataFrame:
    """Return one row per ``features`` element, plus one per file that has none or is unreadable.

    ``accepted`` is true for features with a point or line geometry, false for other features and
    null for non-feature rows. Only accepted features have a ``geom``. ``properties`` preserves the
    original JSON types and adds the municipality code. There is no limit on file size.
    """
    empty_map = create_map().cast("map<string,variant>")
    elements_df = with_columns_no_pushdown(
        explode_json_arrays(files_df, "features"),
        is_feature=try_variant_get("element", "$.type", "string") == "Feature",
        geom_type=try_variant_get("element", "$.geometry.type", "string"),
        coordinates=try_variant_get("element", "$.geometry.coordinates", "variant"),
        members=coalesce(
            try_variant_get("element", "$.properties", "map<string,variant>"), empty_map
        ),
    )
    has_coordinates = isnotnull("coordinates") & ~is_variant_null("coordinates")
    has_supported_geom = (
        col("geom_type").isin(*geometry.GEOMETRY_TYPES).eqNullSafe(True)
        & has_coordinates
    )
    accepted = when(col("is_feature"), has_supported_geom)
    code = col("municipality_code").cast("string")
    key = concat_ws("|", code, *map(_property_text, KEY_PROPERTIES))
    name_parts = array_remove(array(*map(_property_text, NAME_PROPERTIES)), "")
    properties = merge_members(
        col("members"), create_map(lit(CODE_PROPERTY), code.cast("variant"))
    )
    geom = geometry.from_geojson(col("geom_type"), col("coordinates"))
    return elements_df.select(
        "path",
        "municipality_code",
        "problem",
        "element_no",
        accepted.alias("accepted"),
        substring(key, 1, KEY_WIDTH).alias("external_key"),
        substring(array_join(name_parts, " "), 1, NAME_WIDTH).alias("name"),
        "geom_type",
        when(accepted, geom).alias("geom"),
        to_json(properties).alias("properties"),
    )
