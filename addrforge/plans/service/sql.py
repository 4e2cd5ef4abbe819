"""DuckDB SQL equivalents of the queries on the service's export and audit feed."""

from addrforge.catalog.tables import EXPORT_CATALOG
from addrforge.plans.sql import REQUESTS, WELL_FORMED


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    return repr(list(value) if isinstance(value, tuple) else value)


def _values(rows: list[tuple]) -> str:
    return "VALUES " + ", ".join(f"({', '.join(map(_literal, row))})" for row in rows)


_FIELDS = [
    (
        t.name,
        f.name,
        f.kind,
        f.nullable,
        f.default is not None,
        f.width,
        f.allowed,
        f.target,
    )
    for t in EXPORT_CATALOG
    for f in t.fields
]
_KEYS = [(table.name, key.fields) for table in EXPORT_CATALOG for key in table.keys]

_CELLS = f"""{WELL_FORMED},
    fields(table_name, column_name, kind, is_nullable, has_default, width, allowed, target) AS (
        {_values(_FIELDS)}),
    cells AS (
        SELECT *, doc->>column_name AS value, json_type(doc, '$.' || column_name) AS json_type
        FROM unbroken JOIN fields USING (table_name))"""

CHECK_COLUMNS = rf"""
    WITH {_CELLS},
    judged AS (
        SELECT row_no, column_name, table_name,
            if(json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(value AS DOUBLE), NULL) AS n,
            CASE WHEN value IS NULL THEN
                    if(is_nullable OR json_type IS NULL AND has_default, NULL, 'required')
                WHEN length(value) > width THEN 'too_long'
                WHEN (CASE kind WHEN 'bool' THEN json_type = 'BOOLEAN'
                    WHEN 'int' THEN n = floor(n) AND n BETWEEN -2147483648 AND 2147483647
                    WHEN 'decimal' THEN abs(n) < 100000000
                    WHEN 'timestamp' THEN value NOT LIKE '0000%' AND value =
                        strftime(try_strptime(value, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S')
                    ELSE true END) IS NOT TRUE THEN 'bad_type' END AS rule
        FROM cells)
    SELECT * EXCLUDE (n) FROM judged WHERE rule IS NOT NULL
    UNION ALL
    SELECT row_no, if(doc IS NULL, 'doc', 'id'), table_name, if(doc IS NULL, 'broken', 'required')
    FROM parsed WHERE (doc IS NULL OR id IS NULL)
        AND table_name IN (SELECT table_name FROM fields)"""

CHECK_ROW_RULES = rf"""
    WITH {_CELLS},
    judged AS (
        SELECT row_no, column_name, table_name, CASE
            WHEN trim(value, ' ') = '' AND (column_name IN ('username', 'hashed_password', 'title')
                OR column_name = 'name' AND table_name != 'users') THEN 'not_empty'
            WHEN column_name = 'email'
                AND value NOT SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'
                THEN 'email_format'
            WHEN column_name = 'slug'
                AND value NOT SIMILAR TO '[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?' THEN 'slug_format'
            WHEN column_name = 'target_entity_id' AND value = (doc->>'source_entity_id')
                THEN 'not_self'
            WHEN column_name = 'document_type' AND NOT CASE
                WHEN (doc->>'account_kind') IS NULL THEN coalesce(value, 'cpf') IN ('cpf', 'cnpj')
                WHEN (doc->>'account_kind') = 'pf' THEN coalesce(value, 'cpf') = 'cpf'
                WHEN (doc->>'account_kind') = 'pj' THEN coalesce(value, 'cnpj') = 'cnpj'
                ELSE false END THEN 'document_kind' END AS rule
        FROM cells)
    SELECT * FROM judged WHERE rule IS NOT NULL"""

CHECK_DOMAINS = f"""
    WITH {_CELLS}
    SELECT table_name, row_no::VARCHAR AS row_key, column_name, value
    FROM cells WHERE value IS NOT NULL AND NOT list_contains(allowed, value)
    UNION
    SELECT 'log_events', id, 'severity', severity
    FROM log_events WHERE severity NOT IN ('debug', 'info', 'warning', 'error', 'critical')"""

_KEYED = f"""
    unique_keys(table_name, names) AS ({_values(_KEYS)}),
    keyed AS (
        SELECT row_no, array_to_string(names, ',') AS key_name, table_name,
            [if(name = 'id', id, doc->>name) FOR name IN names] AS key_values
        FROM unbroken JOIN unique_keys USING (table_name)
        WHERE list_count(key_values) = len(names)
            AND (key_name != 'document_type,document' OR trim(key_values[2], ' ') != ''))"""

CHECK_UNIQUE_KEYS = f"""
    WITH {WELL_FORMED}, {_KEYED}
    SELECT row_no, key_name, table_name, count(*) OVER same AS sharing_rows,
        min(row_no) OVER same AS first_row_no
    FROM keyed WINDOW same AS (PARTITION BY table_name, key_name, key_values)
    QUALIFY sharing_rows > 1"""

FIND_ORPHANS = f"""
    WITH {_CELLS},
    links AS (
        SELECT table_name, row_no::VARCHAR AS row_key, column_name, value AS missing_id, target
        FROM cells WHERE target IS NOT NULL
        UNION
        SELECT 'log_events', id,
            unnest(['actor_user_id', 'company_id', 'workspace_id', 'project_id']),
            unnest([actor_user_id, company_id, workspace_id, project_id]),
            unnest(['users', 'companies', 'workspaces', 'projects'])
        FROM log_events)
    SELECT * EXCLUDE (target) FROM links l
    WHERE missing_id IS NOT NULL
        AND NOT EXISTS (FROM unbroken u WHERE u.table_name = l.target AND u.id = l.missing_id)"""

RESTORE_APP_TABLES = f"""
    WITH RECURSIVE {_CELLS}, {_KEYED},
    invalid AS (
        SELECT row_no FROM ({CHECK_COLUMNS})
        UNION SELECT row_no FROM ({CHECK_ROW_RULES})
        UNION SELECT TRY_CAST(row_key AS BIGINT) FROM ({CHECK_DOMAINS})
        WHERE table_name != 'log_events'),
    repeated AS (
        SELECT row_no FROM keyed ANTI JOIN invalid USING (row_no)
        QUALIFY row_no > min(row_no) OVER (PARTITION BY table_name, key_name, key_values)),
    candidates AS (
        SELECT * FROM unbroken ANTI JOIN invalid USING (row_no) ANTI JOIN repeated USING (row_no)),
    links AS (
        SELECT * FROM cells SEMI JOIN candidates USING (row_no)
        WHERE target IS NOT NULL AND value IS NOT NULL),
    orphans AS (
        SELECT row_no, table_name, id FROM links l
        WHERE NOT is_nullable
            AND NOT EXISTS (FROM candidates c WHERE c.table_name = l.target AND c.id = l.value)
        UNION
        SELECT l.row_no, l.table_name, l.id
        FROM links l JOIN orphans o ON o.table_name = l.target AND o.id = l.value
        WHERE NOT l.is_nullable),
    loaded AS (SELECT * FROM candidates ANTI JOIN orphans USING (row_no)),
    loose AS (
        SELECT row_no FROM links l SEMI JOIN loaded USING (row_no)
        WHERE NOT EXISTS (FROM loaded t WHERE t.table_name = l.target AND t.id = l.value))
    SELECT row_no, table_name,
        CASE WHEN row_no IN (FROM invalid) THEN 'invalid'
            WHEN row_no IN (FROM repeated) THEN 'duplicate'
            WHEN row_no IN (SELECT row_no FROM orphans) THEN 'orphan' ELSE 'loaded' END AS outcome,
        (SELECT count(*) FROM loose WHERE row_no = p.row_no)::INTEGER AS cleared
    FROM parsed p WHERE table_name IN (SELECT table_name FROM fields)"""

DELETE_COMPANIES = f"""
    WITH RECURSIVE {_CELLS},
    doomed AS (
        SELECT row_no, table_name, id, 0 AS depth
        FROM unbroken WHERE table_name = 'companies' AND (doc->>'status') = 'inactive'
        UNION
        SELECT c.row_no, c.table_name, c.id, d.depth + 1
        FROM cells c JOIN doomed d ON d.table_name = c.target AND d.id = c.value
        WHERE NOT c.is_nullable)
    SELECT row_no, table_name, id, 'deleted' AS effect, NULL AS column_name, min(depth) AS depth
    FROM doomed GROUP BY row_no, table_name, id
    UNION ALL
    SELECT row_no, table_name, id, 'cleared', column_name, NULL
    FROM cells c ANTI JOIN doomed USING (row_no)
    WHERE EXISTS (FROM doomed d WHERE d.table_name = c.target AND d.id = c.value)"""

ERASE_USERS = f"""
    WITH {_CELLS},
    erased AS (FROM unbroken WHERE table_name = 'users' AND (doc->>'status') = 'excluido')
    SELECT row_no, table_name, 'deleted' AS effect, 'id' AS column_name, id AS erased_user_id
    FROM erased
    UNION ALL
    SELECT row_no, table_name, if(is_nullable, 'cleared', 'deleted'), column_name, value
    FROM cells WHERE target = 'users' AND value IN (SELECT id FROM erased)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY is_nullable) = 1"""

CLEAR_AUDIT_REFERENCES = f"""
    WITH {WELL_FORMED},
    named AS (FROM unbroken WHERE id IS NOT NULL),
    people AS (SELECT id FROM named WHERE table_name = 'users' AND (doc->>'status') = 'excluido'),
    firms AS (
        SELECT id FROM named WHERE table_name = 'companies' AND (doc->>'status') = 'inactive'),
    spaces AS (
        SELECT id FROM named WHERE table_name = 'workspaces'
            AND (doc->>'company_id') IN (FROM firms)),
    works AS (
        SELECT id FROM named
        WHERE table_name = 'projects' AND (doc->>'workspace_id') IN (FROM spaces)),
    kept AS (
        SELECT DISTINCT id,
            list_count([e.actor_user_id, e.company_id, e.workspace_id, e.project_id]) AS given,
            if(e.actor_user_id IN (FROM people), NULL, e.actor_user_id) AS actor_user_id,
            if(e.company_id IN (FROM firms), NULL, e.company_id) AS company_id,
            if(e.workspace_id IN (FROM spaces), NULL, e.workspace_id) AS workspace_id,
            if(e.project_id IN (FROM works), NULL, e.project_id) AS project_id
        FROM log_events e)
    SELECT * EXCLUDE (given),
        (given - list_count([actor_user_id, company_id, workspace_id, project_id]))::INTEGER
            AS cleared
    FROM kept"""

CHECK_PERMISSIONS = f"""
    WITH {REQUESTS} SELECT event_id, user_id, company_id, permission, allowed FROM requests"""

EFFECTIVE_PERMISSIONS = f"""
    WITH {REQUESTS}
    SELECT user_id, company_id, permission, count(DISTINCT role_id) AS roles,
        count(DISTINCT event_id) AS requests, max(created_at) AS last_requested_at
    FROM grants LEFT JOIN asked USING (user_id, company_id, permission)
    WHERE user_id || company_id || permission IS NOT NULL GROUP BY ALL"""

SEED_ROLE_GRANTS = f"""
    WITH {WELL_FORMED},
    standard AS (
        SELECT verb || noun AS name
        FROM unnest(['manage_', 'view_']) v(verb),
            unnest(['users', 'company', 'workspaces', 'projects']) n(noun)
        UNION SELECT unnest(['use_ai', 'manage_api_keys', 'view_audit'])),
    wanted AS (
        SELECT 'permissions' AS table_name, name FROM standard
        UNION SELECT 'roles',
            unnest(['superadmin', 'company_admin', 'company_member', 'api_user'])),
    stored AS (
        SELECT table_name, doc->>'name' AS name, coalesce(id, 'row ' || row_no) AS id
            FROM unbroken),
    seeded AS (
        FROM stored
        UNION SELECT *, 'new ' || name FROM wanted ANTI JOIN stored USING (table_name, name)),
    pairs AS (
        SELECT r.id AS role_id, r.name AS role_name,
            p.id AS permission_id, p.name AS permission_name
        FROM seeded r, seeded p WHERE r.table_name = 'roles' AND p.table_name = 'permissions'),
    granted(role_id, permission_id, is_new) AS (
        SELECT doc->>'role_id', doc->>'permission_id', false
        FROM unbroken WHERE table_name = 'role_permissions'
        UNION
        SELECT role_id, permission_id, true FROM pairs
        WHERE role_name = 'superadmin' OR permission_name IN (FROM standard) AND CASE role_name
            WHEN 'company_admin' THEN true
            WHEN 'company_member' THEN permission_name NOT SIMILAR TO 'manage.*|view_audit'
            WHEN 'api_user' THEN permission_name IN ('view_projects', 'use_ai') END)
    SELECT role_name, permission_name, bool_and(is_new) AS is_new
    FROM granted JOIN pairs USING (role_id, permission_id)
    WHERE role_name || permission_name IS NOT NULL GROUP BY ALL"""
