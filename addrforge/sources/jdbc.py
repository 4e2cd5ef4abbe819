"""Read and write keyed tables over JDBC. The database must support standard SQL ``MERGE``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

DEFAULT_BATCH_SIZE = 4_000

_KEY_TYPES = {"string": "VARCHAR(255)", "bigint": "BIGINT"}


@dataclass(frozen=True)
class ColumnType:
    """DDL and SQL conversion templates for a column type that Spark cannot write natively."""

    declared: str
    writing: str = "{}"
    reading: str = "{}"


# PostgreSQL and PostGIS types, keyed by reported type name. Geometries are transferred as WKB.
POSTGIS_TYPES = {
    "geometry": ColumnType(
        "geometry(Geometry, 4326)",
        "ST_SetSRID(CAST(encode({}, 'hex') AS geometry), 4326)",
        "ST_AsBinary({}, 'NDR')",
    ),
    "json": ColumnType("json", "CAST({} AS json)", "CAST({} AS text)"),
    "jsonb": ColumnType("jsonb", "CAST({} AS jsonb)", "CAST({} AS text)"),
    "uuid": ColumnType("uuid", "CAST({} AS uuid)", "CAST({} AS text)"),
}


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, accessed over at most ``connections`` concurrent connections.

    ``name`` may contain a ``{table}`` placeholder for the logical table name, as in
    ``geo.{table}``. Columns whose type is listed in ``types`` are converted on read and write.
    """

    url: str
    name: str = "{table}"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    types: Mapping[str, ColumnType] = field(
        default_factory=POSTGIS_TYPES.copy, repr=False
    )

    def named_for(self, table: str) -> JdbcTable:
        """Return a copy with the ``{table}`` placeholder filled in."""
        return replace(self, name=self.name.format(table=table))

    def type_of(self, type_name: str) -> ColumnType:
        """Look up the conversions for a database type name, which may be qualified and quoted."""
        return self.types.get(
            type_name.rpartition(".")[2].strip('"').lower(), ColumnType(type_name)
        )


@contextmanager
def statement_on(spark: SparkSession, table: JdbcTable) -> Iterator:
    """Yield a JDBC statement for SQL that Spark's writer cannot run. Not used to transfer rows."""
    properties = spark._jvm.java.util.Properties()
    for name, value in table.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(table.url, properties)
    try:
        yield connection.createStatement()
    finally:
        connection.close()


def _execute_in_transaction(statement, commands: Sequence[str]) -> None:
    connection = statement.getConnection()
    connection.setAutoCommit(False)
    try:
        for command in commands:
            statement.execute(command)
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


def _get_column_types(statement, name: str) -> dict[str, str] | None:
    """Return the SQL type of each column, or None if the table cannot be queried."""
    try:
        result = statement.executeQuery(f"SELECT * FROM {name} WHERE 1 = 0")
    except Py4JJavaError:
        return None
    metadata = result.getMetaData()
    indices = range(1, metadata.getColumnCount() + 1)
    columns = {
        metadata.getColumnName(i): metadata.getColumnTypeName(i) for i in indices
    }
    result.close()
    return columns


def _ensure_table(statement, name: str, columns: Mapping[str, str]) -> None:
    existing_columns = _get_column_types(statement, name)
    if existing_columns is None:
        column_defs = ", ".join(
            f'"{column}" {sql_type}' for column, sql_type in columns.items()
        )
        statement.execute(f"CREATE TABLE {name} ({column_defs})")
        return
    for column, sql_type in columns.items():
        if column not in existing_columns:
            statement.execute(f'ALTER TABLE {name} ADD COLUMN "{column}" {sql_type}')


@contextmanager
def _staging_table(statement, beside: JdbcTable) -> Iterator[JdbcTable]:
    """Yield a uniquely named staging table reference and drop the table on exit if it exists."""
    table = replace(beside, name=f"{beside.name}_{uuid.uuid4().hex[:12]}")
    try:
        yield table
    finally:
        if _get_column_types(statement, table.name) is not None:
            statement.execute(f"DROP TABLE {table.name}")


def _append(
    rows: DataFrame, table: JdbcTable, keys: Sequence[str], batch_size: int = 1
) -> None:
    """Append rows in parallel. In a new table, ``keys`` are created with comparable SQL types."""
    key_column_defs = ", ".join(
        f"{key} {_KEY_TYPES[dict(rows.dtypes)[key]]}" for key in keys
    )
    writer = rows.write.options(batchsize=batch_size, numPartitions=table.connections)
    writer.option("createTableColumnTypes", key_column_defs)
    writer.jdbc(table.url, table.name, "append", dict(table.properties))


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def exists(spark: SparkSession, table: JdbcTable) -> bool:
    """Return whether the table exists in the database."""
    with statement_on(spark, table) as statement:
        return _get_column_types(statement, table.name) is not None


def prepare_table(
    template_df: DataFrame,
    table: JdbcTable,
    type_overrides: Mapping[str, str] | None = None,
) -> None:
    """Create a table from the schema of ``template_df``, or add any missing columns.

    The first column is the primary key. ``type_overrides`` maps columns to keys of ``table.types``.
    Other columns use Spark's default types for the database, which allow long strings.
    """
    spark, (key, key_type) = template_df.sparkSession, template_df.dtypes[0]
    with (
        statement_on(spark, table) as statement,
        _staging_table(statement, table) as probe_table,
    ):
        _append(template_df.limit(0), probe_table, [key])
        columns = _get_column_types(statement, probe_table.name)
        columns |= {
            name: table.types[type_name].declared
            for name, type_name in (type_overrides or {}).items()
        }
        columns[key] = f"{_KEY_TYPES[key_type]} NOT NULL PRIMARY KEY"
        _ensure_table(statement, table.name, columns)


def build_merge_statements(
    table: JdbcTable, source_name: str, columns: Mapping[str, str]
) -> list[str]:
    """Build the delete and upsert SQL for a change batch. ``columns`` maps names to SQL types."""
    key, *value_columns = columns
    values = {
        c: table.type_of(type_name).writing.format(f's."{c}"')
        for c, type_name in columns.items()
    }
    updates = ", ".join(f'"{column}" = {values[column]}' for column in value_columns)
    deleted_keys_sql = (
        f"""SELECT "{key}" FROM {source_name} WHERE "change" = 'delete'"""
    )
    return [
        f'DELETE FROM {table.name} WHERE "{key}" IN ({deleted_keys_sql})',
        f'DELETE FROM {table.name} WHERE "{key}" IS NULL '
        f'AND EXISTS ({deleted_keys_sql} AND "{key}" IS NULL)',
        f'MERGE INTO {table.name} t USING {source_name} s ON t."{key}" = s."{key}" '
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"""WHEN NOT MATCHED AND s."change" <> 'delete' """
        f"THEN INSERT ({_listed(list(columns))}) VALUES ({', '.join(values.values())})",
    ]


def send_changes(
    changes: DataFrame,
    table: JdbcTable,
    columns: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    log: JdbcTable | None = None,
) -> int:
    """Upsert or delete rows according to ``change``. The first of ``columns`` is the table's key.

    Runs one transaction per ``commit_no``, starting at 1, and returns the transaction count. Each
    transaction also writes the remaining columns to ``log``, so the log matches what was committed.

    A retried Spark task inserts its rows again, so tasks write to a staging table and each
    transaction deduplicates the staged rows by key.
    """
    key = columns[0]
    batch_columns = changes.drop("commit_no").columns
    log_columns = [name for name in batch_columns if name not in columns]
    with (
        statement_on(changes.sparkSession, table) as statement,
        _staging_table(statement, table) as landing_table,
        _staging_table(statement, table) as batch_table,
    ):
        _append(changes.select(*batch_columns).limit(0), batch_table, [key, "change"])
        # Unlike Spark's seeded random functions, randomUUID returns new values on a task retry.
        staged_df = changes.withColumn(
            "arrival", expr("reflect('java.util.UUID', 'randomUUID')")
        )
        _append(staged_df, landing_table, [key, "change", "arrival"], batch_size)
        statement.execute(
            f'CREATE INDEX ix_{uuid.uuid4().hex} ON {landing_table.name} ("commit_no")'
        )

        column_types = _get_column_types(statement, table.name)
        commands = build_merge_statements(
            table, batch_table.name, {name: column_types[name] for name in columns}
        )
        if log:
            _append(changes.select(*log_columns).limit(0), log, ["change"])
            column_list = _listed(log_columns)
            commands.append(
                f"INSERT INTO {log.name} ({column_list}) SELECT {column_list} FROM {batch_table.name}"
            )

        result = statement.executeQuery(
            f'SELECT MAX("commit_no") FROM {landing_table.name}'
        )
        result.next()
        num_commits = result.getLong(1)
        for commit_no in range(1, num_commits + 1):
            from_clause = f'FROM {landing_table.name} WHERE "commit_no" = {commit_no}'
            deduplicate_sql = (
                f"INSERT INTO {batch_table.name} SELECT {_listed(batch_columns)} {from_clause} "
                f'AND "arrival" IN (SELECT MIN("arrival") {from_clause} GROUP BY "{key}")'
            )
            _execute_in_transaction(
                statement,
                [f"DELETE FROM {batch_table.name}", deduplicate_sql, *commands],
            )
        return num_commits


def read_table(
    spark: SparkSession,
    table: JdbcTable,
    key: str,
    limits: Sequence[str | int] | None = None,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on ``key`` at the sorted bounds in ``limits``.

    By default, integer keys and fixed-width numeric string keys are split into equal ranges.
    """
    properties = {"fetchsize": str(DEFAULT_BATCH_SIZE), **table.properties}
    properties["preferTimestampNTZ"] = "true"
    if limits is None:
        bounds_query = f'(SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {table.name}) b'
        min_key, max_key = spark.read.jdbc(
            table.url, bounds_query, properties=properties
        ).collect()[0]
        limits = _compute_partition_bounds(min_key, max_key, table.connections)
    literals = [
        n if isinstance(n, int) else "'" + n.replace("'", "''") + "'" for n in limits
    ]
    predicates = [
        f'"{key}" >= {low} AND "{key}" < {high}' for low, high in pairwise(literals)
    ]
    if literals:
        predicates += [
            f'"{key}" < {literals[0]} OR "{key}" IS NULL',
            f'"{key}" >= {literals[-1]}',
        ]
    with statement_on(spark, table) as statement:
        column_types = _get_column_types(statement, table.name)
    select_exprs = [
        table.type_of(t).reading.format(f'"{c}"') + f' AS "{c}"'
        for c, t in column_types.items()
    ]
    subquery = f"(SELECT {', '.join(select_exprs)} FROM {table.name}) converted"
    return spark.read.jdbc(
        table.url, subquery, predicates=predicates or None, properties=properties
    )


def _compute_partition_bounds(
    min_key: str | int | None, max_key: str | int | None, num_partitions: int
) -> list:
    if isinstance(min_key, int):
        return [
            min_key + (max_key - min_key) * n // num_partitions
            for n in range(1, num_partitions)
        ]
    if min_key and (min_key + max_key).isdecimal():
        bounds = _compute_partition_bounds(int(min_key), int(max_key), num_partitions)
        return sorted(str(bound).zfill(len(min_key)) for bound in bounds)
    return []
