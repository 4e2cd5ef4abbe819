"""Pre-load inventory of the files in a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, nullif, substring_index, when

from addrforge.operators.joins import lookup_join
from addrforge.sources.delivery import (
    list_delivery_files,
    packed_delivery_path,
    with_checksums,
)
from addrforge.sources.face_files import extract_municipality_code
from addrforge.sources.postal_files import is_postal_file, extract_state_folder
from addrforge.sources.scratch import checkpoint

# Sections in which every file is read, regardless of its name.
_LIST_SECTIONS = "^(states|cities|codes|municipalities)/"


def delivery_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List each delivered file with its section, or ``stray`` if no load reads it.

    For duplicate files, ``same_as`` is the first path with the same checksum.
    """
    path = col("path")
    is_load_input = (
        path.rlike(_LIST_SECTIONS) | isnotnull("uf") | isnotnull("municipality_code")
    )
    files = with_checksums(
        list_delivery_files(spark, root or packed_delivery_path(data_dir))
    ).select(
        "*",
        when(is_postal_file(path), extract_state_folder(path)).alias("uf"),
        when(path.startswith("faces/"), extract_municipality_code(path)).alias(
            "municipality_code"
        ),
    )
    files = checkpoint(files)
    originals = files.groupBy("checksum").agg(F.min("path").alias("original"))
    return lookup_join(files, originals, "checksum").select(
        "path",
        when(is_load_input, substring_index(path, "/", 1))
        .otherwise("stray")
        .alias("kind"),
        "uf",
        "municipality_code",
        "size_bytes",
        nullif("original", "path").alias("same_as"),
    )
