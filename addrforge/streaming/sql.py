"""DuckDB reference queries for the result of each stream after all input is processed."""

from addrforge.plans.sql import NOW, REQUESTS, STAGED, LATEST_USABLE

STREAM_POSTAL_UPSERTS = f"""
    WITH {LATEST_USABLE}
    SELECT cep, w.city_id, p.street_id, w.neighborhood_name, w.complement_hint,
        {NOW} AS updated_at, w.row_no AS source_row_no
    FROM winners w LEFT JOIN postal_codes p USING (cep)
    UNION ALL BY NAME
    SELECT * FROM postal_codes ANTI JOIN winners USING (cep)"""

STREAM_DELIVERY_QUALITY = f"""
    WITH {STAGED}
    SELECT received_at::DATE AS day, uf, count(*) AS row_count,
        count(*) FILTER (s.inactive) AS inactive,
        count(*) FILTER (NOT s.inactive AND city IS NULL) AS bad_city_code,
        count(*) FILTER (valid AND city_id IS NULL) AS unknown_city,
        count(*) FILTER (valid AND city_id IS NOT NULL) AS usable,
        count(*) FILTER (valid AND city_id IS NOT NULL AND code = '00000000') AS zero_codes
    FROM staged s GROUP BY 1, 2"""

STREAM_AUDIT_COUNTS = """
    SELECT date_trunc('hour', created_at) AS hour_start, event_type, severity, count(*) AS events,
        count(*) FILTER (actor_user_id IS NULL) AS without_actor, min(created_at) AS first_at,
        max(created_at) AS last_at
    FROM (SELECT DISTINCT * FROM log_events) GROUP BY ALL"""

STREAM_DENIED_REQUESTS = f"""
    WITH {REQUESTS}
    SELECT user_id, count(*) AS requests, count(*) FILTER (NOT allowed) AS denied,
        min(created_at) FILTER (NOT allowed) AS first_denied_at,
        max(created_at) FILTER (NOT allowed) AS last_denied_at
    FROM requests WHERE user_id IS NOT NULL GROUP BY user_id HAVING denied > 0"""

STREAM_LOGIN_BURSTS = """
    WITH failed AS (
        SELECT DISTINCT id, actor_user_id AS user_id, created_at
        FROM log_events WHERE event_type = 'login.failed' AND actor_user_id IS NOT NULL),
    gaps AS (
        SELECT *,
            created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
        FROM failed),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
            OVER (PARTITION BY user_id ORDER BY created_at) AS burst
        FROM gaps)
    SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS failures
    FROM numbered GROUP BY user_id, burst HAVING failures >= 5"""
