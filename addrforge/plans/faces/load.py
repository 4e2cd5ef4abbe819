"""Load street-face GeoJSON files into the map feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from addrforge.errors import RejectedInputError
from addrforge.operators import faces, merge
from addrforge.operators.checks import require_empty
from addrforge.plans.waves import SINGLE_WAVE, Pace, Wave, load_in_waves
from addrforge.sources.delivery import packed_delivery_path, require_files
from addrforge.sources.face_files import (
    list_face_files,
    mark_unknown_cities,
    scan_elements,
)
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Change, Partitions, Warehouse, read_tables

log = logging.getLogger(__name__)

FEATURES = "cartography_features"
LAYERS = "cartography_layers"
REPORT = "face_load_report"
TOTALS = "face_load_totals"
STAGED = "face_features"
UNREADABLE = "face_unreadable_files"


def replace_municipality_partitions(
    warehouse: Warehouse,
    elements: DataFrame,
    previous_report: DataFrame | None = None,
    strict: bool = False,
) -> tuple[Partitions, DataFrame]:
    """Return the replacement feature partitions and updated load report for the scanned files.

    For each municipality, the readable file whose path sorts last takes precedence, across both
    current and previously processed files. The municipalities to overwrite come from the file list
    rather than the features, so a file with no features clears its municipality.
    """
    summaries = faces.summarize_files(elements).withColumn("is_new", lit(True))
    if previous_report is not None:
        conflicting_files = faces.find_conflicting_files(previous_report, summaries)
        summaries = summaries.unionByName(
            conflicting_files.withColumn("is_new", lit(False))
        )
    outcomes = stage(faces.mark_superseded_files(summaries))
    new_files = outcomes.filter("is_new").withColumn("layer_key", lit(faces.FACE_LAYER))
    if strict:
        invalid_files = new_files.filter(
            "outcome IN ('invalid_json', 'oversized_element')"
        )
        error_message = "a street-face file cannot be read as a JSON object"
        require_empty(
            invalid_files.select("path", "outcome"), error_message, RejectedInputError
        )
    partition_keys = faces.loaded_files(new_files).select(
        "layer_key", "municipality_code"
    )
    existing_partitions = warehouse.partitions(FEATURES, partition_keys)
    merged_rows = merge.replace_by_keys(
        existing_partitions.rows,
        faces.build_feature_rows(elements, new_files),
        partition_keys,
    )
    report = outcomes.drop("is_new")
    if previous_report is not None:
        report = merge.replace_by_keys(previous_report, report, report.select("path"))
    return existing_partitions.replaced_by(merged_rows), report


def _totals(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        "count_if(outcome = 'loaded') AS loaded_files",
        "count_if(outcome != 'loaded') AS skipped_files",
        "sum(if(outcome = 'loaded', accepted, 0)) AS inserted_features",
        "sum(if(outcome = 'loaded', skipped, 0)) AS skipped_geometries",
    )


def run_face_load(
    warehouse: Warehouse,
    root: str,
    *,
    ufs: Sequence[str] = (),
    limit: int | None = None,
    allow_unknown_city: bool = False,
    strict: bool = False,
    pace: Pace = SINGLE_WAVE,
) -> bool:
    """Overwrite the faces of each municipality that has a file under ``root``.

    Files whose code matches no city are skipped unless ``allow_unknown_city`` is set. Unreadable
    files leave their municipality unchanged; with ``strict``, invalid JSON raises instead. ``ufs``
    and ``limit`` filter the input files. An interrupted load resumes where it left off.

    Also writes ``face_load_report`` (the outcome of each file) and ``face_load_totals``. Returns
    whether the load is complete.
    """
    cities = warehouse.read("cities")
    files = require_files(
        list_face_files(warehouse.spark, root, ufs, limit), "face files", root
    )
    if (
        not allow_unknown_city
        and cities.filter("ibge_municipality_code IS NOT NULL").isEmpty()
    ):
        log.warning(
            "no city has an official code, so every file is skipped; run a backfill first"
        )

    def build_wave_changes(wave: Wave) -> dict[str, Change]:
        wave_files = (
            wave.files
            if allow_unknown_city
            else mark_unknown_cities(wave.files, cities)
        )
        elements = stage(scan_elements(wave_files))
        feature_partitions, report = replace_municipality_partitions(
            warehouse, elements, wave.report, strict
        )
        return {
            FEATURES: feature_partitions,
            LAYERS: faces.ensure_layer(warehouse.read(LAYERS)),
            REPORT: report,
            TOTALS: _totals(report),
        }

    load_params = {
        "root": root,
        "ufs": sorted(ufs),
        "limit": limit,
        "any_city": allow_unknown_city,
    }
    return load_in_waves(
        warehouse,
        files,
        build_wave_changes,
        report=REPORT,
        identity=load_params,
        pace=pace,
    )


def load_street_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered face files and return the full feature table, flattened."""
    warehouse = Warehouse(spark, data_dir)
    run_face_load(warehouse, packed_delivery_path(data_dir))
    return faces.flatten_features(warehouse.read(FEATURES))


def resume_face_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a face load halfway, resume it, and return the outcome of each file."""
    root = packed_delivery_path(data_dir)
    initial_warehouse = Warehouse(spark, data_dir)
    run_face_load(
        initial_warehouse, root, pace=Pace.halfway(list_face_files(spark, root))
    )
    resumed_warehouse = Warehouse(spark, data_dir, initial_warehouse.target)
    run_face_load(resumed_warehouse, root)
    return resumed_warehouse.read(REPORT)


def run_face_staging(
    warehouse: Warehouse, root: str, *, ufs: Sequence[str] = ()
) -> None:
    """Stage all features from readable files in ``face_features``, including those a load skips.

    Unreadable files are listed in ``face_unreadable_files``.
    """
    elements = scan_elements(list_face_files(warehouse.spark, root, ufs))
    target_table = when(isnotnull("accepted"), STAGED).when(
        isnotnull("problem"), UNREADABLE
    )
    columns_by_table = {
        STAGED: elements.drop("problem").columns,
        UNREADABLE: ["path", "problem"],
    }
    warehouse.commit(warehouse.write_split(elements, target_table, columns_by_table))


def scan_face_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all features from readable files with their labels, flagging those a load skips."""
    warehouse = Warehouse(spark, data_dir)
    run_face_staging(warehouse, packed_delivery_path(data_dir))
    label_columns = [
        "path",
        "element_no",
        "municipality_code",
        "external_key",
        "name",
        "geom_type",
    ]
    return (
        warehouse.read(STAGED)
        .select(*label_columns, "accepted", *faces.position_summary(col("geom")))
        .withColumn("positions", when(col("accepted"), col("positions")))
    )


def face_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Preview the faces that a delivery would add, remove or update, without loading it."""
    files = list_face_files(spark, root or packed_delivery_path(data_dir))
    elements = stage(scan_elements(files).drop("properties"))
    outcomes = stage(faces.mark_superseded_files(faces.summarize_files(elements)))
    return faces.diff_faces(elements, outcomes, *read_tables(spark, data_dir, FEATURES))
