"""Seed roles and evaluate user permissions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import access
from addrforge.operators.joins import flag_matches
from addrforge.plans import AS_OF
from addrforge.sources.warehouse import Warehouse, read_tables

_ROLE_TABLES = ("roles", "permissions", "role_permissions")


def run_role_seed(
    warehouse: Warehouse, *, as_of: datetime, with_catalog: bool = False
) -> None:
    """Insert any missing standard roles, permissions and grants without deleting existing ones.

    Reads the three role tables from the warehouse if they all exist, otherwise from the export. New
    ids are derived from names, so they are stable across reruns. ``role_seed_report`` lists all
    grants by name. ``with_catalog`` also writes ``role_catalog``: all roles and permissions with
    their descriptions and user and company counts, which requires a full scan of role assignments.
    """
    if all(map(warehouse.has, _ROLE_TABLES)):
        existing = access.RoleTables(*warehouse.read_all(*_ROLE_TABLES))
    else:
        existing = access.RoleTables.from_export(warehouse.read("app_rows"), as_of)
    seeded = existing.seeded(as_of)
    report = flag_matches(
        seeded.named_grants(), existing.named_grants(), "was_stored"
    ).selectExpr("role_name", "permission_name", "NOT was_stored AS is_new")
    tables = {name: getattr(seeded, name) for name in _ROLE_TABLES}
    if with_catalog:
        existing_names = existing.described_names().drop("description")
        tables["role_catalog"] = (
            flag_matches(seeded.described_names(), existing_names, "old")
            .join(
                seeded.holder_counts(warehouse.read("app_rows")),
                ["kind", "name"],
                "left",
            )
            .selectExpr(
                "kind", "name", "description", "NOT old AS is_new", "users", "companies"
            )
            .fillna(0, ["users", "companies"])
        )
    warehouse.commit({**tables, "role_seed_report": report})


def seed_role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed roles and return every role-permission grant, flagging the new ones."""
    warehouse = Warehouse(spark, data_dir)
    run_role_seed(warehouse, as_of=AS_OF)
    return warehouse.read("role_seed_report")


def role_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed roles and return every role and permission with its user and company counts."""
    warehouse = Warehouse(spark, data_dir)
    run_role_seed(warehouse, as_of=AS_OF, with_catalog=True)
    return warehouse.read("role_catalog")


def check_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each access request is granted by one of the user's roles in that company."""
    events, app_rows = read_tables(spark, data_dir, "log_events", "app_rows")
    requests = access.extract_access_requests(events).drop("created_at").distinct()
    return access.authorize_requests(
        requests, access.build_permission_lookup(access.get_user_grants(app_rows))
    )


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an access review of permissions per user and company, with last request times."""
    events, app_rows = read_tables(spark, data_dir, "log_events", "app_rows")
    return access.build_access_review(
        access.get_user_grants(app_rows), access.extract_access_requests(events)
    )
