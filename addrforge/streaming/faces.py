"""Streaming ingestion of street-face files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import faces
from addrforge.plans.faces.load import FEATURES, LAYERS, replace_municipality_partitions
from addrforge.sources.face_files import (
    filter_face_files,
    list_face_files,
    mark_unknown_cities,
    scan_elements,
)
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Change, Warehouse
from addrforge.streaming.feeds import (
    FILES_PER_BATCH,
    stream_new_files,
    run_stream,
    replay_table,
)

REPORT = "face_stream_report"


def run_face_reloads(
    warehouse: Warehouse, files: DataFrame, *, every: str | None = None
) -> None:
    """Overwrite municipalities in the face layer from a stream of packed or listed files.

    For each municipality, the readable file whose path sorts last is used, regardless of arrival
    order. Only the partitions affected by a batch are written. ``face_stream_report`` records the
    outcome of every file, including unreadable ones.
    """

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        elements = stage(
            scan_elements(mark_unknown_cities(batch, warehouse.read("cities")))
        )
        municipality_codes = elements.select("municipality_code")
        if warehouse.has(REPORT):
            existing_report = warehouse.partitions(REPORT, municipality_codes)
            features, report = replace_municipality_partitions(
                warehouse, elements, existing_report.rows
            )
            return {FEATURES: features, REPORT: existing_report.replaced_by(report)}
        features, report = replace_municipality_partitions(warehouse, elements)
        layers = faces.ensure_layer(warehouse.read(LAYERS))
        return {FEATURES: features, REPORT: report, LAYERS: layers}

    face_dir_files = files.filter("startswith(path, 'faces/')")
    run_stream(
        filter_face_files(face_dir_files),
        warehouse,
        "face_reloads",
        build_changes,
        every,
    )


def run_face_watch(
    warehouse: Warehouse,
    root: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: float | None = None,
) -> None:
    """Ingest new face files under ``root`` into the face layer, once or every ``poll_seconds``.

    ``face_stream_report`` records the outcome of every file, including empty and unreadable ones.
    """
    while True:
        files = list_face_files(warehouse.spark, root)
        run_face_reloads(
            warehouse, stream_new_files(warehouse, files, "faces", files_per_batch)
        )
        if poll_seconds is None:
            return
        time.sleep(poll_seconds)


def stream_face_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the source files into the face layer and return a summary per municipality."""
    warehouse = Warehouse(spark, data_dir)
    run_face_reloads(warehouse, replay_table(warehouse, "source_files"))
    return faces.summarize_layer(*warehouse.read_all(FEATURES, REPORT))
