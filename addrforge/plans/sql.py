"""Shared SQL fragments for the DuckDB reference queries used in tests.

They favor readability over scalability, using window functions and correlated subqueries.
"""

from addrforge.plans import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"
IS_FACE = "layer_key = 'ibge_faces_logradouros_2022'"

_SPACE = r"[\s\x0b\x{85}\p{Z}]"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def filled(expr: str) -> str:
    """Return SQL that trims whitespace and converts blank strings to null."""
    return f"nullif({strip(expr)}, '')"


def fold(expr: str) -> str:
    """Return SQL that strips accents, lowercases and normalizes whitespace."""
    return f"trim(regexp_replace(lower(strip_accents({expr})), '{_SPACE}+', ' ', 'g'), ' ')"


def integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return f"nullif(regexp_extract({strip(expr)}, '^[+-]?[0-9]{{1,18}}$'), '')::BIGINT"


# Staged postal rows with normalized postal code, integer city code, status flags and city id.
STAGED = f"""
    interpreted AS (
        SELECT *,
            lpad(left(regexp_replace(coalesce(cep, ''), '[^0-9]', '', 'g'), 8), 8, '0') AS code,
            {integer("city_code")} AS city,
            coalesce(lower({strip("active")}), '')
                IN ('0', 'false', 'f', 'n', 'no', 'inativo', 'nao', 'não') AS inactive
        FROM postal_rows),
    staged AS (
        SELECT r.*, city IS NOT NULL AND NOT inactive AS valid,
            (SELECT min(id) FROM cities WHERE external_code = r.city) AS city_id
        FROM interpreted r)"""

# The latest valid row with a known city per postal code, mapped to the postal code table's columns.
LATEST_USABLE = f"""{STAGED},
    winners AS (
        SELECT code AS cep, row_no, city_id,
            left({filled("neighborhood")}, 255) AS neighborhood_name,
            left({filled("complement")}, 255) AS complement_hint
        FROM staged WHERE valid AND city_id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY code))"""


def json_object(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, yielding null for anything else."""
    parsed = f"TRY_CAST({expr} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


# Exported rows whose document is a JSON object.
WELL_FORMED = f"""
    parsed AS (SELECT row_no, table_name, id, {json_object("doc")} AS doc FROM app_rows),
    unbroken AS (SELECT * FROM parsed WHERE doc IS NOT NULL)"""

# Permissions granted to users by role, and distinct access requests with their allow/deny result.
REQUESTS = f"""{WELL_FORMED},
    grants AS (
        SELECT u.doc->>'user_id' AS user_id, u.doc->>'company_id' AS company_id,
            u.doc->>'role_id' AS role_id, p.doc->>'name' AS permission
        FROM unbroken u
        JOIN unbroken g ON (g.doc->>'role_id') = (u.doc->>'role_id')
        JOIN unbroken p ON p.id = (g.doc->>'permission_id')
        WHERE u.table_name = 'user_roles' AND g.table_name = 'role_permissions'
            AND p.table_name = 'permissions'),
    asked AS (
        SELECT DISTINCT id AS event_id, actor_user_id AS user_id, company_id, created_at,
            CASE WHEN json_type({json_object("payload")}, '$.permission') = 'VARCHAR'
                THEN {json_object("payload")}->>'permission' END AS permission
        FROM log_events WHERE event_type = 'access.request'),
    requests AS (
        SELECT *, EXISTS (
            FROM grants g WHERE g.user_id = a.user_id AND g.permission = a.permission
                AND (a.company_id IS NULL OR g.company_id = a.company_id)) AS allowed
        FROM asked a)"""
