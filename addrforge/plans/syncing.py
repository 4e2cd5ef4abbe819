"""Incremental, resumable sync of the address tables to an external replica."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    when,
    zeroifnull,
)

from addrforge.errors import VerificationError
from addrforge.operators.differences import DELETE, INSERT
from addrforge.operators.graph import find_terminal_nodes
from addrforge.operators.joins import flag_matches
from addrforge.operators.merge import union_all
from addrforge.plans import AS_OF
from addrforge.plans.cities.backfill import run_backfill
from addrforge.plans.cities.seed import run_city_repair
from addrforge.plans.postal.load import run_postal_load
from addrforge.plans.publishing import publish_tables
from addrforge.sources.copies import ChangeSet, Replica, Target, open_replica
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.jdbc import DEFAULT_BATCH_SIZE
from addrforge.sources.literals import create_literal_df
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.scratch import new_scratch_path
from addrforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Primary key of each table, in dependency order: referenced tables come first.
KEYS = {"cities": "id", "streets": "id", "postal_codes": "cep"}
SENT_ROWS = "sync_sent_rows"
FINISHED_RUNS = "sync_finished_runs"

_SENT_ROW_SCHEMA = """
    sync_no bigint, table_name string, row_key string, change string, changed_columns string"""


def _diff_table(warehouse: Warehouse, replica: Replica, table: str) -> ChangeSet:
    source_df = warehouse.read(table, SCHEMAS[table])
    compare_cols = {
        name: col(name) for name in source_df.columns[1:] if name != "updated_at"
    }
    return replica.compare(table, source_df, compare_cols)


def _compute_hierarchy_depths(cities: DataFrame) -> DataFrame:
    """Count each city's ancestors within ``cities``. Cities in a cycle are omitted."""
    edges = cities.selectExpr("id AS node", "parent_city_id AS next").dropDuplicates(
        ["node"]
    )
    flagged = flag_matches(edges, cities.selectExpr("id AS next"), "is_among")
    roots = find_terminal_nodes(
        flagged.selectExpr("node", "if(is_among, next, NULL) AS next")
    )
    return roots.selectExpr("node AS id", "steps AS depth")


def _rank_by_dependency(changes: ChangeSet, replica: Replica) -> ChangeSet:
    """Rank city changes so parents are inserted before their districts and deleted after them."""
    inserted, deleted = (
        changes.rows.filter(col("change") == kind) for kind in (INSERT, DELETE)
    )
    to_delete = replica.read("cities", "id").join(
        deleted.select("id"), "id", "left_semi"
    )
    with_depth = changes.rows.join(
        _compute_hierarchy_depths(inserted).union(_compute_hierarchy_depths(to_delete)),
        "id",
        "left",
    )
    depth = coalesce("depth", lit(len(changes)))
    rank = when(col("change") == DELETE, -depth).otherwise(depth)
    return replace(changes, rows=with_depth.withColumn("rank", rank))


def _steps(warehouse: Warehouse, replica: Replica) -> list[ChangeSet]:
    """Return all change sets in an order that preserves referential integrity."""
    cities, streets, postal_codes = (
        _diff_table(warehouse, replica, table) for table in KEYS
    )
    if replica.commits_for(cities) > 1:
        cities = _rank_by_dependency(cities, replica)
    upserts = [cities.only_writes(), streets.only_writes()]
    return [*upserts, postal_codes, streets.only_deletions(), cities.only_deletions()]


def _get_last_sync_no(replica: Replica) -> int:
    runs = replica.read(FINISHED_RUNS, "sync_no")
    return 0 if runs is None else runs.agg(zeroifnull(F.max("sync_no"))).head()[0]


def run_sync(
    warehouse: Warehouse,
    target: Target,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_commits: int | None = None,
) -> bool:
    """Sync changed cities, streets and postal codes to a target. Return whether the sync finished.

    Changes come from a diff against the target's current contents, regardless of their cause;
    ``updated_at`` is not compared. Referenced rows are written before the rows that reference them
    and deleted after those references are gone. A database target commits ``batch_size`` rows at a
    time, and a folder target one table's writes or deletions. Each commit logs its rows in the
    target's ``sync_sent_rows``.

    A sync that crashed, or stopped after ``max_commits``, resumes with the remaining changes under
    the same sync number. It is recorded in ``sync_finished_runs`` once the target is read back and
    matches the warehouse.
    """
    replica = open_replica(
        warehouse.spark, target, [*KEYS, SENT_ROWS, FINISHED_RUNS], batch_size
    )
    sync_no = _get_last_sync_no(replica) + 1
    commits_left = math.inf if max_commits is None else max_commits
    for step in filter(None, _steps(warehouse, replica)):
        audit_cols = {
            "sync_no": lit(sync_no).cast("bigint"),
            "table_name": lit(step.table),
            "row_key": col(KEYS[step.table]).cast("string"),
        }
        num_commits = min(replica.commits_for(step), commits_left)
        replica.send(
            replace(step, rows=step.rows.withColumns(audit_cols)),
            SENT_ROWS,
            num_commits,
        )
        if num_commits < replica.commits_for(step):
            return False
        log.info(
            "%s: wrote %d rows and deleted %d", step.table, step.writes, step.deletions
        )
        commits_left -= num_commits

    for table in KEYS:
        if remaining := _diff_table(warehouse, replica, table):
            raise VerificationError(
                f"{len(remaining)} rows of {table} still differ in the target"
            )
    run_df = warehouse.spark.range(sync_no, sync_no + 1, numPartitions=1)
    run_df = run_df.select(
        col("id").alias("sync_no"), current_timestamp().alias("finished_at")
    )
    replica.send(replica.compare(FINISHED_RUNS, run_df).only_writes())
    return True


def last_sent_rows(spark: SparkSession, target: Target) -> DataFrame:
    """Return the rows sent by the last finished sync, across restarts, with their target values."""
    replica = open_replica(spark, target)
    audit_log = replica.read(SENT_ROWS, "sync_no") or create_literal_df(
        spark, [], _SENT_ROW_SCHEMA
    )
    target_df = union_all(
        (
            replica.read(table, key) or create_literal_df(spark, [], SCHEMAS[table])
        ).selectExpr("*", f"'{table}' AS table_name", f"string({key}) AS row_key")
        for table, key in KEYS.items()
    )
    latest = audit_log.filter(col("sync_no") == _get_last_sync_no(replica))
    return latest.join(target_df, ["table_name", "row_key"], "left").select(
        *[
            "table_name",
            "row_key",
            "change",
            "changed_columns",
            "ibge_municipality_code",
        ],
        *[
            "parent_city_id",
            "city_id",
            "street_id",
            "neighborhood_name",
            "complement_hint",
        ],
    )


def sync_address_changes(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish a replica, run a backfill, postal load and city repair, and return synced rows."""
    target = target or new_scratch_path(spark, "published")
    warehouse = Warehouse(spark, data_dir)
    root = packed_delivery_path(data_dir)
    publish_tables(warehouse, target, list(KEYS))
    run_backfill(warehouse, root, as_of=AS_OF)
    run_postal_load(warehouse, root, as_of=AS_OF)
    run_city_repair(warehouse, as_of=AS_OF)
    run_sync(warehouse, target)
    return last_sent_rows(spark, target)
