"""Schemas of the stored tables.

Columns missing from an older version of a table are read as null. Jobs preserve any extra stored
columns unchanged when they write a new version.
"""

SCHEMAS = {
    "states": """
        id bigint, external_code bigint, name string, uf string, ibge_state_code bigint,
        updated_at timestamp_ntz""",
    "cities": """
        id bigint, name string, state_id bigint, external_code bigint,
        ibge_municipality_code bigint, parent_city_id bigint, updated_at timestamp_ntz""",
    "streets": """
        id bigint, city_id bigint, street_type string, name string, updated_at timestamp_ntz""",
    "postal_codes": """
        cep string, city_id bigint, street_id bigint, neighborhood_name string,
        complement_hint string, updated_at timestamp_ntz""",
    "cartography_layers": """
        id string, layer_key string, title string, description string, srid int, meta string,
        is_active boolean""",
    "cartography_features": """
        id bigint, layer_key string, municipality_code bigint, external_key string, name string,
        geom struct<type:string, srid:int, coordinates:array<array<array<double>>>>,
        properties string""",
    "postal_rows": """
        row_no bigint, file_path string, uf string, cep string, street string, complement string,
        neighborhood string, city_code string, active string, received_at timestamp_ntz""",
    "source_files": """
        path string, content binary, modified_at timestamp_ntz""",
    "migrations": """
        id bigint, package_name string, file_name string, environment string, status string,
        applied_at timestamp_ntz, applied_by string, execution_time_ms int, checksum string,
        notes string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "migration_logs": """
        id bigint, migration_id bigint, step_order int, step_description string, log_level string,
        log_message string, logged_at timestamp_ntz""",
    "ledger_calls": """
        call_id bigint, kind string, package_name string, file_name string, environment string,
        batch_date string, status string, log_level string, message string,
        called_at timestamp_ntz""",
    "log_events": """
        id string, event_type string, severity string, actor_user_id string, company_id string,
        workspace_id string, project_id string, message string, payload string,
        created_at timestamp_ntz""",
    "app_rows": """
        row_no bigint, table_name string, id string, doc string""",
    "more_app_rows": """
        row_no bigint, table_name string, id string, doc string""",
}
