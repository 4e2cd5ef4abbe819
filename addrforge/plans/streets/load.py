"""Build the street table from the postal files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from addrforge.operators import merge, streets
from addrforge.operators.checks import with_total_row
from addrforge.operators.joins import lookup_join
from addrforge.plans import AS_OF
from addrforge.plans.postal.load import RECORD_ORDER, files_to_load, stage_lines
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Warehouse

REPORT = "street_load_report"


def _report(
    lines: DataFrame, incoming_df: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    first_seen_df = incoming_df.groupBy(*streets.STREET_KEY).agg(
        F.min("path").alias("path")
    )
    count_dfs = [
        lines.select("path"),
        first_seen_df.selectExpr("path", "1 AS streets"),
        incoming_df.join(postal_codes, "cep", "left_semi").selectExpr(
            "path", "1 AS links"
        ),
    ]
    return with_total_row(merge.union_all(count_dfs).fillna(0), "path")


def commit_streets(warehouse: Warehouse, lines: DataFrame, as_of: datetime) -> None:
    """Upsert streets from staged postal lines, link postal codes to them and write a load report.

    Streets are clustered by state, and only clusters containing an incoming city are rewritten.
    """
    existing_df, postal_codes, cities = warehouse.read_all(
        "streets", "postal_codes", "cities"
    )
    incoming_df = stage(streets.get_latest_delivered_streets(lines, RECORD_ORDER))
    clusters = warehouse.clusters("streets", incoming_df.select("city_id"))
    max_id = merge.get_max_id(
        existing_df.select("id"), postal_codes.select("street_id")
    )
    keyed_df = streets.assign_street_ids(incoming_df, clusters.rows, max_id)
    merged_df = merge.upsert(
        clusters.rows, merge.with_updated_at(keyed_df, as_of), ["id"]
    )
    states = cities.groupBy(col("id").alias("city_id")).agg(
        F.min("state_id").alias("_state")
    )
    with_state_df = lookup_join(merged_df, states, "city_id").select(
        *merged_df.columns, "_state"
    )
    postal_partitions = warehouse.partitions("postal_codes", incoming_df.select("cep"))
    linked_df = streets.link_postal_codes(
        postal_partitions.rows, incoming_df, keyed_df, as_of
    )
    warehouse.commit(
        {
            "streets": clusters.replaced_by(with_state_df, "_state"),
            "postal_codes": postal_partitions.replaced_by(linked_df),
            REPORT: _report(lines, incoming_df, postal_partitions.rows),
        }
    )


def run_street_load(
    warehouse: Warehouse,
    root: str,
    *,
    as_of: datetime,
    ufs: Sequence[str] = (),
    delimiter: str | None = None,
) -> None:
    """Load streets from the postal files and link existing postal codes to them.

    Run this after the postal load, since it inserts no postal codes. ``street_load_report`` counts
    streets and links per file and in total, attributing each street to the first file it is in.
    """
    files = files_to_load(warehouse.spark, root, ufs)
    lines = stage_lines(files, warehouse.read("cities"), delimiter)
    commit_streets(warehouse, lines, as_of)


def load_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the street load and return each street with its previous id and linked postal codes."""
    warehouse = Warehouse(spark, data_dir)
    previous_df = warehouse.read("streets")
    run_street_load(warehouse, packed_delivery_path(data_dir), as_of=AS_OF)
    loaded_df = streets.with_linked_codes(
        *warehouse.read_all("streets", "postal_codes")
    )
    return merge.with_old_id(loaded_df, previous_df).select(
        *streets.STREET_KEY, "old_id", "updated_at", "linked_codes", "first_cep"
    )


def street_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street and link counts, per postal file and in total, for a dry run of the load."""
    warehouse = Warehouse(spark, data_dir)
    lines = stage_lines(
        files_to_load(spark, packed_delivery_path(data_dir)), warehouse.read("cities")
    )
    incoming_df = streets.get_latest_delivered_streets(lines, RECORD_ORDER)
    return _report(lines, incoming_df, warehouse.read("postal_codes"))
