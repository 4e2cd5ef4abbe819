"""Role-based access control (RBAC): users have roles per company, and roles grant permissions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from addrforge.catalog.model import Catalog
from addrforge.catalog.tables import EXPORT_CATALOG, SERVICE_CATALOG
from addrforge.functions.documents import as_string, parse_object
from addrforge.functions.ids import stable_uuid
from addrforge.functions.times import timestamp
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.joins import flag_matches, lookup_join
from addrforge.operators.merge import insert_if_absent, union_all
from addrforge.operators.records import exported_table, parse_export, to_typed
from addrforge.sources.literals import create_literal_df
from addrforge.sources.scratch import checkpoint

# The standard roles and permissions, with their descriptions.
STANDARD_ROLES = {
    "superadmin": "Acesso total",
    "company_admin": "Administrador da company (PF/PJ)",
    "company_member": "Membro da company",
    "api_user": "Acesso via API",
}
STANDARD_PERMISSIONS = {
    "manage_users": "Gerenciar usuarios",
    "view_users": "Visualizar usuarios",
    "manage_company": "Gerenciar company",
    "view_company": "Visualizar company",
    "manage_workspaces": "Gerenciar workspaces",
    "view_workspaces": "Visualizar workspaces",
    "manage_projects": "Gerenciar projetos/obras",
    "view_projects": "Visualizar projetos/obras",
    "use_ai": "Usar copiloto de IA",
    "manage_api_keys": "Gerenciar API keys",
    "view_audit": "Visualizar auditoria",
}

# The role that has every permission, and the default grants for the other roles.
UNRESTRICTED_ROLE = "superadmin"
STANDARD_GRANTS = {
    "company_admin": STANDARD_PERMISSIONS,
    "company_member": (
        "view_users",
        "view_company",
        "view_workspaces",
        "view_projects",
        "use_ai",
    ),
    "api_user": ("view_projects", "use_ai"),
}

REQUEST_KEY = ["user_id", "company_id", "permission"]
_GRANT_KEY = ["role_id", "permission_id"]


@dataclass(frozen=True)
class RoleTables:
    """The three typed tables that map roles to permissions."""

    roles: DataFrame
    permissions: DataFrame
    role_permissions: DataFrame

    @classmethod
    def from_export(cls, app_rows: DataFrame, as_of: datetime) -> RoleTables:
        """Load the tables from an export in a single scan, preserving ``row_no``."""
        tables = Catalog(
            SERVICE_CATALOG[name]
            for name in ("roles", "permissions", "role_permissions")
        )
        records = checkpoint(parse_export(app_rows, tables))
        return cls(*[to_typed(records, table, as_of, "row_no") for table in tables])

    def seeded(self, as_of: datetime) -> RoleTables:
        """Return the tables with any missing standard roles, permissions and grants inserted."""
        spark = self.roles.sparkSession

        def seed_table(
            target: DataFrame, table_name: str, seed_df: DataFrame
        ) -> DataFrame:
            keys = seed_df.drop("description").columns
            new_id = stable_uuid(table_name, *map(col, keys))
            incoming = seed_df.withColumns(
                {"id": new_id, "created_at": timestamp(as_of)}
            )
            return checkpoint(insert_if_absent(target, incoming, keys))

        def create_seed_df(descriptions: dict[str, str]) -> DataFrame:
            rows = [
                {"name": name, "description": text}
                for name, text in descriptions.items()
            ]
            return create_literal_df(spark, rows, "name string, description string")

        roles = seed_table(self.roles, "roles", create_seed_df(STANDARD_ROLES))
        permissions = seed_table(
            self.permissions, "permissions", create_seed_df(STANDARD_PERMISSIONS)
        )
        rules = [
            {"role": role, "name": n}
            for role, names in STANDARD_GRANTS.items()
            for n in names
        ]
        explicit_grants = lookup_join(
            permissions,
            create_literal_df(spark, rules, "role string, name string"),
            "name",
        )
        required_grants = explicit_grants.unionByName(
            permissions.withColumn("role", lit(UNRESTRICTED_ROLE))
        )
        grants = lookup_join(
            required_grants.selectExpr("role", "id AS permission_id"),
            roles.selectExpr("name AS role", "id AS role_id").distinct(),
            "role",
            "inner",
        )
        grants = seed_table(
            self.role_permissions,
            "role_permissions",
            grants.select(*_GRANT_KEY).distinct(),
        )
        return RoleTables(roles, permissions, grants)

    def named_grants(self) -> DataFrame:
        """Return the grants as distinct (``role_name``, ``permission_name``) pairs."""
        grants = self.role_permissions.select(*_GRANT_KEY)
        for kind, table in {"role": self.roles, "permission": self.permissions}.items():
            names = (
                table.selectExpr(f"id AS {kind}_id", f"name AS {kind}_name")
                .dropna()
                .distinct()
            )
            grants = lookup_join(grants, names, f"{kind}_id", "inner")
        return grants.select("role_name", "permission_name").distinct()

    def described_names(self) -> DataFrame:
        """Return the first ``description``, by ``row_no``, for each (``kind``, ``name``)."""
        tables = {"role": self.roles, "permission": self.permissions}
        df = union_all(
            table.withColumn("kind", lit(kind)) for kind, table in tables.items()
        )
        first_description = min_by("description", struct("row_no")).alias("description")
        return df.dropna(subset="name").groupBy("kind", "name").agg(first_description)

    def holder_counts(self, app_rows: DataFrame) -> DataFrame:
        """Count distinct ``users`` and ``companies`` per assigned role and granted permission."""
        user_roles = exported_table(
            app_rows, EXPORT_CATALOG["user_roles"], "role_id", "user_id", "company_id"
        )
        role_names = self.roles.selectExpr(
            "id AS role_id", "name AS role_name"
        ).distinct()
        entitlements = [
            role_names.selectExpr(
                "role_name", "'role' AS kind", "role_name AS name"
            ).distinct(),
            self.named_grants().selectExpr(
                "role_name", "'permission' AS kind", "permission_name AS name"
            ),
        ]
        role_entitlements = lookup_join(
            role_names, union_all(entitlements), "role_name", "inner"
        )
        user_count = count_distinct("user_id").alias("users")
        counts = user_count, count_distinct("company_id").alias("companies")
        return (
            lookup_join(user_roles, role_entitlements, "role_id", "inner")
            .groupBy("kind", "name")
            .agg(*counts)
        )


def get_user_grants(app_rows: DataFrame) -> DataFrame:
    """Return one row per distinct (``user_id``, ``company_id``, ``permission``, ``role_id``)."""
    permission_names = exported_table(
        app_rows, EXPORT_CATALOG["permissions"], "name"
    ).selectExpr("id AS permission_id", "name AS permission")
    role_permissions = exported_table(
        app_rows, EXPORT_CATALOG["role_permissions"], *_GRANT_KEY
    )
    grants = lookup_join(
        role_permissions, permission_names.dropna().distinct(), "permission_id", "inner"
    )
    membership_key = ["user_id", "company_id", "role_id"]
    user_roles = (
        exported_table(app_rows, EXPORT_CATALOG["user_roles"], *membership_key)
        .select(*membership_key)
        .distinct()
    )
    return lookup_join(
        user_roles,
        grants.select("role_id", "permission").distinct(),
        "role_id",
        "inner",
    )


def extract_access_requests(events: DataFrame) -> DataFrame:
    """Extract access requests from batch or streaming audit events, without deduplicating."""
    requests = events.filter("event_type = 'access.request'")
    return with_columns_no_pushdown(
        requests, asked=parse_object("payload")["permission"]
    ).select(
        col("id").alias("event_id"),
        col("actor_user_id").alias("user_id"),
        "company_id",
        as_string(col("asked")).alias("permission"),
        "created_at",
    )


def build_permission_lookup(grants: DataFrame) -> DataFrame:
    """Expand each grant into company and wildcard scopes for :func:`authorize_requests`."""
    scopes = explode(expr("array(concat('=', company_id), '*')"))
    return grants.select("user_id", "permission", scopes.alias("scope"))


def authorize_requests(requests: DataFrame, permission_lookup: DataFrame) -> DataFrame:
    """Add a non-null ``allowed`` flag. Requests without a company match grants in any company."""
    scoped = requests.withColumn(
        "scope", expr("coalesce(concat('=', company_id), '*')")
    )
    return flag_matches(scoped, permission_lookup, "allowed").select(
        *requests.columns, "allowed"
    )


def build_access_review(grants: DataFrame, requests: DataFrame) -> DataFrame:
    """List permissions per user and company, with role and request counts and last request time."""
    effective_grants = (
        grants.dropna().groupBy(*REQUEST_KEY).agg(count("*").alias("roles"))
    )
    usage = requests.groupBy(*REQUEST_KEY).agg(
        count_distinct("event_id").alias("requests"),
        F.max("created_at").alias("last_requested_at"),
    )
    return effective_grants.join(usage, REQUEST_KEY, "left").fillna(0, ["requests"])
