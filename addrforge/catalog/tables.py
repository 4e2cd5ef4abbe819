"""Schemas for the 29 tables of the writing service and its run ledger, plus the export subsets."""

from __future__ import annotations

from addrforge.catalog.model import (
    NOW,
    Catalog,
    Field,
    UniqueKey,
    CheckConstraint,
    Table,
)

NOT_EMPTY = CheckConstraint("not_empty", "trim(value) != ''")
NOT_SELF = CheckConstraint("not_self", "value != other")

# Format constraints for email addresses and slugs.
EMAIL_FORMAT = CheckConstraint(
    "email_format", r"value RLIKE r'\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z'"
)
SLUG_FORMAT = CheckConstraint(
    "slug_format", r"value RLIKE r'\A[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\z'"
)

# Individuals (pf) are identified by a CPF and companies (pj) by a CNPJ.
DOCUMENT_KIND = CheckConstraint(
    "document_kind",
    "other = 'pf' AND ifnull(value, 'cpf') = 'cpf'"
    " OR other = 'pj' AND ifnull(value, 'cnpj') = 'cnpj'",
)

_CREATED_AT = Field("created_at", "timestamp", default=NOW)
_UPDATED_AT = Field("updated_at", "timestamp", default=NOW)


def _text(name: str, width: int | None = None, **kwargs) -> Field:
    return Field(name, width=width, **kwargs)


def _nullable_field(name: str, width: int | None = None, kind: str = "text") -> Field:
    return Field(name, kind, nullable=True, width=width)


def _enum_field(name: str, values: str, default: str | None = None, **kwargs) -> Field:
    return Field(name, allowed=tuple(values.split()), default=default, **kwargs)


def _bool_field(name: str, default: bool | None = None) -> Field:
    return Field(name, "bool", default=default)


def _json_field(name: str, default: str = "{}") -> Field:
    return Field(name, "json", default=default)


def _foreign_key(name: str, target: str, **kwargs) -> Field:
    return Field(name, target=target, **kwargs)


def _nullable_foreign_key(name: str, target: str) -> Field:
    return Field(name, nullable=True, target=target)


def _unique_key(*fields: str, if_filled: str | None = None) -> UniqueKey:
    return UniqueKey(fields, if_filled)


def _table(name: str, *elements: Field | UniqueKey) -> Table:
    fields = tuple(elem for elem in elements if isinstance(elem, Field))
    return Table(
        name, fields, tuple(elem for elem in elements if isinstance(elem, UniqueKey))
    )


def _immutable_table(name: str, *elements: Field | UniqueKey) -> Table:
    return _table(name, *elements, _CREATED_AT)


def _mutable_table(name: str, *elements: Field | UniqueKey) -> Table:
    return _table(name, *elements, _CREATED_AT, _UPDATED_AT)


_ADMIN_TABLES = [
    _mutable_table(
        "migrations",
        _text("package_name", 100),
        _text("file_name", 255),
        _text("environment", 50),
        _text("status", 20, default="pending"),
        _nullable_field("applied_at", kind="timestamp"),
        _nullable_field("applied_by", 100),
        _nullable_field("execution_time_ms", kind="int"),
        _nullable_field("checksum", 64),
        _nullable_field("notes"),
        _unique_key("package_name", "file_name", "environment"),
    ),
    _table(
        "migration_logs",
        _foreign_key("migration_id", "migrations"),
        Field("step_order", "int"),
        _text("step_description"),
        _text("log_level", 20, default="INFO"),
        _text("log_message"),
        Field("logged_at", "timestamp", default=NOW),
    ),
    _mutable_table(
        "email_templates",
        _text("code", 100, rule=NOT_EMPTY),
        _text("name", 255),
        _text("subject", 500),
        _text("body_html"),
        _nullable_field("body_text"),
        _text("locale", 10, default="pt-BR"),
        _bool_field("is_active", True),
        _unique_key("code", "locale"),
    ),
]

_ACCOUNT_TABLES = [
    _mutable_table(
        "users",
        _text("username", 255, rule=NOT_EMPTY),
        _text("email", 255, rule=EMAIL_FORMAT),
        _text("hashed_password", 255, rule=NOT_EMPTY),
        _enum_field("status", "ativo inativo pendente cancelado excluido", "ativo"),
        _bool_field("mfa_enabled", False),
        _bool_field("is_blocked", False),
        _bool_field("is_active", True),
        _nullable_field("name", 255),
        _nullable_field("phone", 20),
        _unique_key("username"),
        _unique_key("email"),
    ),
    _mutable_table(
        "companies",
        _enum_field("account_kind", "pf pj"),
        _text("name", 255, rule=NOT_EMPTY),
        _nullable_field("legal_name", 255),
        _nullable_field("document", 20),
        _enum_field(
            "document_type",
            "cpf cnpj",
            nullable=True,
            rule=DOCUMENT_KIND,
            other="account_kind",
        ),
        _nullable_field("email", 255),
        _nullable_field("phone", 20),
        _enum_field("status", "active inactive suspended", "active"),
        _bool_field("is_active", True),
        _nullable_foreign_key("owner_user_id", "users"),
        _enum_field("plan", "free pro studio enterprise", "free"),
        _json_field("settings"),
        _unique_key("document_type", "document", if_filled="document"),
    ),
    _mutable_table(
        "workspaces",
        _foreign_key("company_id", "companies"),
        _text("name", 255, rule=NOT_EMPTY),
        _text("slug", 100, rule=SLUG_FORMAT),
        _enum_field("workspace_kind", "personal organization", "personal"),
        _nullable_field("description"),
        _bool_field("is_active", True),
        _json_field("settings"),
        _unique_key("company_id", "slug"),
    ),
    _mutable_table(
        "workspace_members",
        _foreign_key("workspace_id", "workspaces"),
        _foreign_key("user_id", "users"),
        _enum_field("role", "owner admin editor reviewer reader", "editor"),
        _nullable_foreign_key("invited_by", "users"),
        Field("joined_at", "timestamp", default=NOW),
        _unique_key("workspace_id", "user_id"),
    ),
    _mutable_table(
        "company_ai_config",
        _foreign_key("company_id", "companies"),
        _text("provider", 50, default="openai"),
        _nullable_field("model_default", 100),
        _json_field("settings"),
        _bool_field("is_active", True),
        _unique_key("company_id"),
    ),
]

_SECURITY_TABLES = [
    _immutable_table(
        "roles",
        _text("name", 50, rule=NOT_EMPTY),
        _nullable_field("description", 255),
        _unique_key("name"),
    ),
    _immutable_table(
        "permissions",
        _text("name", 100, rule=NOT_EMPTY),
        _nullable_field("description", 255),
        _unique_key("name"),
    ),
    _immutable_table(
        "role_permissions",
        _foreign_key("role_id", "roles"),
        _foreign_key("permission_id", "permissions"),
        _unique_key("role_id", "permission_id"),
    ),
    _immutable_table(
        "user_roles",
        _foreign_key("user_id", "users"),
        _foreign_key("role_id", "roles"),
        _foreign_key("company_id", "companies"),
        _unique_key("user_id", "role_id", "company_id"),
    ),
    _mutable_table(
        "sessions",
        _foreign_key("user_id", "users"),
        _nullable_foreign_key("company_id", "companies"),
        _nullable_foreign_key("workspace_id", "workspaces"),
        _text("refresh_token_hash", 255),
        _nullable_field("user_agent"),
        _nullable_field("ip_address"),
        Field("expires_at", "timestamp"),
        _nullable_field("revoked_at", kind="timestamp"),
    ),
    _mutable_table(
        "api_keys",
        _foreign_key("company_id", "companies"),
        _text("name", 255),
        _text("key_prefix", 32),
        _text("key_hash", 255),
        _json_field("scopes", "[]"),
        _bool_field("is_active", True),
        _nullable_field("last_used_at", kind="timestamp"),
        _nullable_field("expires_at", kind="timestamp"),
        _nullable_foreign_key("created_by", "users"),
        _unique_key("key_hash"),
    ),
    _immutable_table(
        "login_audit",
        _nullable_foreign_key("user_id", "users"),
        _nullable_field("email_attempt", 255),
        _bool_field("success"),
        _nullable_field("failure_reason", 255),
        _nullable_field("ip_address"),
        _nullable_field("user_agent"),
    ),
    _immutable_table(
        "log_events",
        _text("event_type", 100),
        _enum_field("severity", "debug info warning error critical", "info"),
        _nullable_foreign_key("actor_user_id", "users"),
        _nullable_foreign_key("company_id", "companies"),
        _nullable_foreign_key("workspace_id", "workspaces"),
        _nullable_foreign_key("project_id", "projects"),
        _text("message"),
        _json_field("payload"),
    ),
]

_PROJECT_TABLES = [
    _mutable_table(
        "projects",
        _foreign_key("workspace_id", "workspaces"),
        _text("name", 255, rule=NOT_EMPTY),
        _text("slug", 100, rule=SLUG_FORMAT),
        _nullable_field("synopsis"),
        _enum_field("status", "draft active archived published", "draft"),
        _json_field("settings"),
        _nullable_foreign_key("created_by", "users"),
        _unique_key("workspace_id", "slug"),
    ),
    _mutable_table(
        "project_members",
        _foreign_key("project_id", "projects"),
        _foreign_key("user_id", "users"),
        _enum_field("role", "owner editor reviewer reader", "editor"),
        _unique_key("project_id", "user_id"),
    ),
    _mutable_table(
        "entities",
        _foreign_key("project_id", "projects"),
        _enum_field("kind", "character place object event theme other"),
        _text("name", 255, rule=NOT_EMPTY),
        _nullable_field("summary"),
        _json_field("attributes"),
        _nullable_foreign_key("created_by", "users"),
    ),
    _mutable_table(
        "entity_relations",
        _foreign_key("project_id", "projects"),
        _foreign_key("source_entity_id", "entities"),
        _foreign_key(
            "target_entity_id", "entities", rule=NOT_SELF, other="source_entity_id"
        ),
        _text("relation_type", 100),
        _nullable_field("notes"),
        _json_field("attributes"),
        _unique_key("source_entity_id", "target_entity_id", "relation_type"),
    ),
    # A "spark" here is a fragment of a literary work, unrelated to Apache Spark.
    _mutable_table(
        "sparks",
        _foreign_key("project_id", "projects"),
        _nullable_field("title", 500),
        _text("body", rule=NOT_EMPTY),
        _enum_field("status", "inbox processing linked archived discarded", "inbox"),
        _enum_field("source", "user ai import system", "user"),
        _json_field("metadata"),
        _nullable_foreign_key("created_by", "users"),
    ),
    _immutable_table(
        "spark_mentions",
        _foreign_key("spark_id", "sparks"),
        _text("mention_text", 255),
        _nullable_field("start_offset", kind="int"),
        _nullable_field("end_offset", kind="int"),
        _nullable_foreign_key("resolved_entity_id", "entities"),
    ),
    _immutable_table(
        "spark_entity_links",
        _foreign_key("spark_id", "sparks"),
        _foreign_key("entity_id", "entities"),
        Field(
            "link_strength", "decimal", nullable=True, default=1, precision=5, scale=4
        ),
        _bool_field("created_by_ai", False),
        _unique_key("spark_id", "entity_id"),
    ),
    _mutable_table(
        "chapters",
        _foreign_key("project_id", "projects"),
        _text("title", 500, rule=NOT_EMPTY),
        Field("position", "int", default=0),
        _enum_field("status", "draft in_review revised final", "draft"),
        _nullable_field("summary"),
        _nullable_foreign_key("created_by", "users"),
    ),
    _immutable_table(
        "chapter_revisions",
        _foreign_key("chapter_id", "chapters"),
        Field("revision_number", "int"),
        _text("body"),
        _nullable_field("word_count", kind="int"),
        _nullable_foreign_key("created_by", "users"),
        _unique_key("chapter_id", "revision_number"),
    ),
    _immutable_table(
        "spark_chapter_links",
        _foreign_key("spark_id", "sparks"),
        _foreign_key("chapter_id", "chapters"),
        _nullable_field("notes"),
        _unique_key("spark_id", "chapter_id"),
    ),
    _mutable_table(
        "mural_nodes",
        _foreign_key("project_id", "projects"),
        _enum_field(
            "kind", "idea plot character_note theme ai_suggestion other", "idea"
        ),
        _text("title", 500, rule=NOT_EMPTY),
        _nullable_field("body"),
        Field("position_x", "decimal", default=0, precision=12, scale=4),
        Field("position_y", "decimal", default=0, precision=12, scale=4),
        _nullable_field("color", 32),
        _nullable_foreign_key("linked_entity_id", "entities"),
        _nullable_foreign_key("linked_spark_id", "sparks"),
        _nullable_foreign_key("created_by", "users"),
        _bool_field("created_by_ai", False),
    ),
    _mutable_table(
        "mural_edges",
        _foreign_key("project_id", "projects"),
        _foreign_key("source_node_id", "mural_nodes"),
        _foreign_key(
            "target_node_id", "mural_nodes", rule=NOT_SELF, other="source_node_id"
        ),
        _nullable_field("label", 255),
        _text("edge_type", 100, default="relates"),
        _nullable_foreign_key("created_by", "users"),
        _bool_field("created_by_ai", False),
        _unique_key("source_node_id", "target_node_id", "edge_type"),
    ),
    _immutable_table(
        "feed_events",
        _foreign_key("project_id", "projects"),
        _enum_field(
            "kind",
            "spark_ingested entity_created entity_updated relation_created chapter_revised"
            " mural_updated ai_analysis system",
        ),
        _nullable_field("title", 500),
        _nullable_field("body"),
        _json_field("payload"),
        _nullable_foreign_key("actor_user_id", "users"),
        _nullable_foreign_key("related_spark_id", "sparks"),
        _nullable_foreign_key("related_entity_id", "entities"),
        _nullable_foreign_key("related_chapter_id", "chapters"),
        _nullable_foreign_key("related_mural_node_id", "mural_nodes"),
    ),
]

SERVICE_CATALOG = Catalog(
    [*_ADMIN_TABLES, *_ACCOUNT_TABLES, *_SECURITY_TABLES, *_PROJECT_TABLES]
)

# Tables and fields exported in ``app_rows``. Timestamp columns are added below.
_EXPORTED_FIELDS = {
    "users": "username email hashed_password status mfa_enabled is_blocked is_active name",
    "companies": "account_kind name document document_type status plan owner_user_id settings",
    "workspaces": "company_id name slug workspace_kind",
    "workspace_members": "workspace_id user_id role invited_by",
    "roles": "name",
    "permissions": "name",
    "role_permissions": "role_id permission_id",
    "user_roles": "user_id role_id company_id",
    "projects": "workspace_id name slug status created_by",
    "chapters": "project_id title position status created_by",
    "chapter_revisions": "chapter_id revision_number body word_count created_by",
    "entities": "project_id name kind created_by",
    "entity_relations": "project_id source_entity_id target_entity_id relation_type",
    "mural_nodes": "project_id title position_x position_y linked_entity_id created_by",
}

EXPORT_CATALOG = SERVICE_CATALOG.only(
    {
        name: [*fields.split(), "created_at", "updated_at"]
        for name, fields in _EXPORTED_FIELDS.items()
    }
)

# Tables stored with typed columns rather than as exported JSON documents.
TYPED_TABLES = ("log_events", "migrations", "migration_logs")

# All remaining tables, exported in ``more_app_rows``.
ADDITIONAL_EXPORT_CATALOG = Catalog(
    t for t in SERVICE_CATALOG if t.name not in (*EXPORT_CATALOG.names, *TYPED_TABLES)
)
