"""External table replicas, in a database or in folders, that accept row-level changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from addrforge.operators import merge
from addrforge.operators.differences import DELETE, diff_rows
from addrforge.operators.ordering import number_rows
from addrforge.sources import jdbc
from addrforge.sources.scratch import stage, stage_measured
from addrforge.sources.warehouse import Append, Partitions, Warehouse

Target = jdbc.JdbcTable | str


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes to apply to a replica table, with write and deletion counts.

    ``rows`` has the table's ``columns``, key first, and a ``change`` column. Rows with a lower
    ``rank`` are never committed after those with a higher one. Extra columns are for the audit log.
    """

    table: str
    columns: Sequence[str]
    rows: DataFrame
    writes: int
    deletions: int

    def __len__(self) -> int:
        return self.writes + self.deletions

    @staticmethod
    def between(
        table: str,
        source_df: DataFrame,
        target_df: DataFrame | None,
        compare_cols: Mapping[str, Column] | None = None,
    ) -> ChangeSet:
        """Materialize the result of :func:`diff_rows` so applying the changes cannot alter it."""
        diff_df, counts = stage_measured(
            diff_rows(source_df, target_df, compare_cols),
            writes=count_if(col("change") != DELETE),
            deletions=count_if(col("change") == DELETE),
        )
        return ChangeSet(
            table, source_df.columns, diff_df.withColumn("rank", lit(0)), **counts
        )

    def only_writes(self) -> ChangeSet:
        """Return only the inserts and updates."""
        return replace(
            self, rows=self.rows.filter(col("change") != DELETE), deletions=0
        )

    def only_deletions(self) -> ChangeSet:
        """Return only the deletions."""
        return replace(self, rows=self.rows.filter(col("change") == DELETE), writes=0)


@dataclass(frozen=True)
class DatabaseReplica:
    """A database replica that applies changes in transactions of ``batch_size`` rows."""

    spark: SparkSession
    tables: jdbc.JdbcTable
    batch_size: int

    def read(self, table: str, key: str) -> DataFrame | None:
        """Read a table from the replica, or return None if it does not exist."""
        db_table = self.tables.named_for(table)
        return (
            jdbc.read_table(self.spark, db_table, key)
            if jdbc.exists(self.spark, db_table)
            else None
        )

    def compare(
        self,
        table: str,
        source_df: DataFrame,
        compare_cols: Mapping[str, Column] | None = None,
    ) -> ChangeSet:
        """Diff the source against the replica table, reading it once and adding missing columns."""
        target_df = self.read(table, source_df.columns[0])
        target_df = None if target_df is None else stage(target_df)
        jdbc.prepare_table(source_df, self.tables.named_for(table))
        return ChangeSet.between(table, source_df, target_df, compare_cols)

    def commits_for(self, changes: ChangeSet) -> int:
        """Return the number of commits needed to apply the changes."""
        return -(-len(changes) // self.batch_size)

    def send(
        self,
        changes: ChangeSet,
        log_table: str | None = None,
        max_commits: int | None = None,
    ) -> None:
        """Apply the changes in rank and key order, stopping after ``max_commits`` if given."""
        if not changes:
            return
        commit_no = expr(f"(position - 1) div {self.batch_size} + 1")
        df = number_rows(changes.rows, ["rank", changes.columns[0]])
        df = df.withColumn("commit_no", commit_no).drop("rank", "position")
        if max_commits is not None:
            df = df.filter(col("commit_no") <= max_commits)
        db_table, db_log_table = (
            name and self.tables.named_for(name) for name in (changes.table, log_table)
        )
        jdbc.send_changes(df, db_table, changes.columns, self.batch_size, db_log_table)


@dataclass(frozen=True)
class FolderReplica:
    """A folder replica where each commit replaces the affected key-range partitions."""

    warehouse: Warehouse

    def read(self, table: str, key: str) -> DataFrame | None:
        """Read a table from the replica, or return None if it does not exist."""
        return self.warehouse.read(table) if self.warehouse.has(table) else None

    def compare(
        self,
        table: str,
        source_df: DataFrame,
        compare_cols: Mapping[str, Column] | None = None,
    ) -> ChangeSet:
        """Diff the source against the replica table."""
        return ChangeSet.between(
            table, source_df, self.read(table, source_df.columns[0]), compare_cols
        )

    def commits_for(self, changes: ChangeSet) -> int:
        """Return the number of commits needed to apply the changes."""
        return min(len(changes), 1)

    def send(
        self,
        changes: ChangeSet,
        log_table: str | None = None,
        max_commits: int | None = None,
    ) -> None:
        """Apply the changes in a single commit, unless ``max_commits`` is 0."""
        if changes and max_commits != 0:
            log_append = (
                {log_table: Append(changes.rows.drop("rank", *changes.columns))}
                if log_table
                else {}
            )
            self.warehouse.commit({changes.table: self.applied(changes), **log_append})

    def applied(self, changes: ChangeSet) -> Partitions:
        """Return the affected partitions with the changes applied, keeping replica-only columns."""
        key = changes.columns[:1]
        upserts = changes.only_writes().rows.select(*changes.columns)
        if not self.warehouse.has(changes.table):
            return Partitions(upserts, key)
        partitions = self.warehouse.partitions(changes.table, changes.rows.select(*key))
        target_df = merge.add_missing_columns(
            partitions.rows.dropna(subset=key), upserts.schema
        )
        if set(target_df.columns) != set(upserts.columns):
            upserts = merge.upserted_rows(target_df.dropDuplicates(key), upserts, key)
        return partitions.replaced_by(
            merge.replace_by_keys(target_df, upserts, changes.rows.select(*key))
        )


Replica = DatabaseReplica | FolderReplica


def open_replica(
    spark: SparkSession,
    target: Target,
    tables: Sequence[str] = (),
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
) -> Replica:
    """Open the replica at a JDBC or folder target for the given ``tables``."""
    if isinstance(target, str):
        return FolderReplica(Warehouse(spark, target=target))
    if batch_size < 1:
        raise ValueError("a batch needs at least one row")
    if len({target.named_for(table).name for table in tables}) < len(tables):
        raise ValueError(
            "for several tables, the name in the database must contain {table}"
        )
    return DatabaseReplica(spark, target, batch_size)
