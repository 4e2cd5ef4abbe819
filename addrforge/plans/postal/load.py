"""Jobs that load postal CSV files into the postal code table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, when

from addrforge.operators import merge, postal
from addrforge.operators.checks import TOTAL, with_total_row
from addrforge.plans import AS_OF
from addrforge.plans.waves import SINGLE_WAVE, Pace, Wave, load_in_waves
from addrforge.sources.delivery import packed_delivery_path, require_files
from addrforge.sources.postal_files import (
    FIELDS,
    list_postal_files,
    profile_dialects,
    scan_lines,
)
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Append, Change, Warehouse

RECORD_ORDER = ["path", "record_no"]

REPORT = "postal_load_report"
QUARANTINE = "postal_load_quarantine"
ORIGINS = "postal_load_origins"
RECORDS = "postal_records"
SHORT_LINES = "postal_short_lines"

_IS_SHORT = "line_no IS NOT NULL AND record_no IS NULL"


def files_to_load(spark: SparkSession, root: str, ufs: Sequence[str] = ()) -> DataFrame:
    """List a delivery's postal files. Raise if there are none, as the root is probably wrong."""
    return require_files(list_postal_files(spark, root, ufs), "postal files", root)


def stage_lines(
    files: DataFrame, cities: DataFrame, delimiter: str | None = None
) -> DataFrame:
    """Parse, classify and stage the files' lines once, for reuse by all outputs of a load."""
    reason = when(isnull("line_no"), "empty_file").when(expr(_IS_SHORT), "short_line")
    lines = postal.classify_rows(scan_lines(files, delimiter), cities)
    return stage(lines.withColumn("reason", coalesce(reason, "reason")))


def _count_by_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("path").agg(
        count("record_no").alias("records"),
        expr(f"count_if({postal.IS_VALID}) AS valid_records"),
        expr(f"count_if({postal.IS_USABLE}) AS known_city"),
    )


def _build_wave_changes(
    warehouse: Warehouse,
    lines: DataFrame,
    as_of: datetime,
    prior_report: DataFrame | None = None,
) -> dict[str, Change]:
    """Build the changes to ``postal_codes`` and the audit tables from a wave's staged lines."""
    updates = stage(
        postal.get_latest_usable_rows(lines, RECORD_ORDER).drop("record_no")
    )
    rejected = lines.filter("reason != 'empty_file'").select(
        "path", "line_no", *FIELDS, "reason"
    )
    partial_counts = [_count_by_file(lines)]
    if prior_report is None:
        changes = {ORIGINS: updates.select("cep", "path"), QUARANTINE: rejected}
    else:
        # For each code, the file whose path sorts last takes precedence regardless of commit order.
        origins = warehouse.partitions(ORIGINS, updates.select("cep"))
        joined = updates.join(
            origins.rows.withColumnRenamed("path", "displaced"), "cep", "left"
        )
        updates = stage(joined.filter("displaced IS NULL OR displaced < path"))
        partial_counts.append(prior_report.filter(col("path") != TOTAL))
        partial_counts.append(
            updates.selectExpr("displaced AS path", "-1 AS applied").dropna()
        )
        merged_origins = merge.upsert(
            origins.rows, updates.select("cep", "path"), ["cep"]
        )
        changes = {
            ORIGINS: origins.replaced_by(merged_origins),
            QUARANTINE: Append(rejected),
        }
    partial_counts.append(updates.selectExpr("path", "1 AS applied"))
    changes[REPORT] = with_total_row(merge.union_all(partial_counts).fillna(0), "path")

    existing = warehouse.partitions("postal_codes", updates.select("cep"))
    merged = merge.upsert(
        existing.rows, merge.with_updated_at(updates.drop("path"), as_of), ["cep"]
    )
    return changes | {"postal_codes": existing.replaced_by(merged)}


def commit_postal_codes(
    warehouse: Warehouse, lines: DataFrame, as_of: datetime
) -> None:
    """Load already staged lines in one commit, clearing the progress of any interrupted load."""
    warehouse.commit(
        _build_wave_changes(warehouse, lines, as_of), progress={REPORT: None}
    )


def run_postal_load(
    warehouse: Warehouse,
    root: str,
    *,
    as_of: datetime,
    ufs: Sequence[str] = (),
    delimiter: str | None = None,
    pace: Pace = SINGLE_WAVE,
) -> bool:
    """Upsert the postal files under ``root`` into ``postal_codes``; return whether all are loaded.

    Keeps the last usable record per code, ordered by path and record number. It overwrites the
    city and both text columns, even with nulls, and preserves the street link. ``ufs`` restricts
    the load to the given state folders and ``delimiter`` overrides detection. An interrupted load
    resumes where it left off.

    Also writes ``postal_load_report`` (counts per file and in total), ``postal_load_quarantine``
    (rejected lines, with a reason) and ``postal_load_origins`` (the source file of each code).
    """

    def process_wave(wave: Wave) -> dict[str, Change]:
        lines = stage_lines(wave.files, warehouse.read("cities"), delimiter)
        return _build_wave_changes(warehouse, lines, as_of, wave.report)

    files = files_to_load(warehouse.spark, root, ufs)
    identity = {"root": root, "ufs": sorted(ufs), "delimiter": delimiter}
    return load_in_waves(
        warehouse, files, process_wave, report=REPORT, identity=identity, pace=pace
    )


def load_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered postal files and return the updated postal code table."""
    warehouse = Warehouse(spark, data_dir)
    run_postal_load(warehouse, packed_delivery_path(data_dir), as_of=AS_OF)
    return warehouse.read("postal_codes")


def resume_postal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a postal load halfway, resume it and return the load report.

    For each file, the report counts all records, valid records, records with a known city and
    records that are the latest for their code across the whole load. It matches the report of an
    uninterrupted load.
    """
    root = packed_delivery_path(data_dir)
    interrupted = Warehouse(spark, data_dir)
    run_postal_load(
        interrupted,
        root,
        as_of=AS_OF,
        pace=Pace.halfway(list_postal_files(spark, root)),
    )
    resumed = Warehouse(spark, data_dir, interrupted.target)
    run_postal_load(resumed, root, as_of=AS_OF)
    return resumed.read(REPORT)


def run_postal_staging(
    warehouse: Warehouse,
    root: str,
    *,
    ufs: Sequence[str] = (),
    delimiter: str | None = None,
) -> None:
    """Write the raw records of the postal files, with record numbers, to ``postal_records``.

    Lines with fewer than six fields are written to ``postal_short_lines``.
    """
    lines = scan_lines(list_postal_files(warehouse.spark, root, ufs), delimiter)
    target_table = when(isnotnull("record_no"), RECORDS).when(
        expr(_IS_SHORT), SHORT_LINES
    )
    columns = {
        RECORDS: [*RECORD_ORDER, *FIELDS],
        SHORT_LINES: ["path", "line_no", *FIELDS],
    }
    warehouse.commit(warehouse.write_split(lines, target_table, columns))


def scan_postal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postal file records with their path and record number, for any CSV dialect."""
    warehouse = Warehouse(spark, data_dir)
    run_postal_staging(warehouse, packed_delivery_path(data_dir))
    return warehouse.read(RECORDS)


def profile_postal_dialects(
    spark: SparkSession, data_dir: str, root: str | None = None, sniff: bool = False
) -> DataFrame:
    """Report the encoding, delimiter, size and load order of each postal file before loading.

    With ``sniff``, delimiters are inferred from the field counts of many lines instead of from the
    first line alone.
    """
    return profile_dialects(
        files_to_load(spark, root or packed_delivery_path(data_dir)), sniff
    )
