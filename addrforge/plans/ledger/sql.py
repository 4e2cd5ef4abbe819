"""DuckDB SQL for the ledger queries."""

from addrforge.plans.sql import NOW, integer

_PLAIN = """CASE environment WHEN 'produção' THEN 'producao' WHEN 'homologação' THEN 'homologacao'
    ELSE environment END"""

_STATUS = f"""
    published AS (
        SELECT package_name, {_PLAIN} AS environment,
            first(batch_date ORDER BY call_id DESC) AS batch_date
        FROM ledger_calls
        WHERE kind = 'publish' AND package_name IS NOT NULL AND environment IS NOT NULL
        GROUP BY 1, 2),
    newest AS (
        SELECT package_name, environment, id AS run_id, lower(status) AS stored,
            count(*) OVER (PARTITION BY package_name, environment) AS runs
        FROM migrations
        QUALIFY 1 = row_number() OVER (
            PARTITION BY package_name, environment ORDER BY created_at DESC, id DESC)),
    deployments AS (SELECT * FROM published LEFT JOIN newest USING (package_name, environment))"""

PACKAGE_STATUS = f"""
    WITH {_STATUS}
    SELECT package_name, environment,
        CASE WHEN run_id IS NULL THEN 'pending'
            WHEN stored IN ('completed', 'success', 'ok', 'failed', 'rolled_back') THEN stored
            ELSE 'applied' END AS status,
        run_id, coalesce(runs, 0) AS runs
    FROM deployments"""

PENDING_PACKAGES = f"""
    WITH {_STATUS}
    SELECT package_name, environment, coalesce(stored, 'pending') AS status, batch_date,
        coalesce({integer("split_part(package_name, '_', 4)")}, 0) AS version,
        row_number() OVER (PARTITION BY environment ORDER BY version, package_name) AS position
    FROM deployments WHERE run_id IS NULL OR stored IN ('failed', 'rolled_back')"""

ENVIRONMENT_DRIFT = f"""
    WITH named AS (
        SELECT *, unnest(regexp_extract(
            package_name, '(?s)^PKG_([A-Z]+)_V([0-9]{{1,18}})_([0-9]{{1,18}})_(.+)$',
            ['tag', 'major_digits', 'version_digits', 'schema_name']))
        FROM ({PACKAGE_STATUS})),
    packages AS (
        SELECT tag, major_digits::BIGINT AS major, version_digits::BIGINT AS version, schema_name,
            status, status NOT IN ('pending', 'failed', 'rolled_back') AS deployed,
            dense_rank() OVER (PARTITION BY tag ORDER BY major, version) AS release
        FROM named
        WHERE tag || ' ' || environment
            IN ('DSV desenvolvimento', 'HMG homologacao', 'PRD producao')
        QUALIFY package_name = min(package_name) OVER (
            PARTITION BY tag, major, version, schema_name)),
    lined_up AS (
        SELECT major, version, schema_name,
            coalesce(max(status) FILTER (tag = 'DSV'), 'absent') AS dsv_status,
            coalesce(max(status) FILTER (tag = 'HMG'), 'absent') AS hmg_status,
            coalesce(max(status) FILTER (tag = 'PRD'), 'absent') AS prd_status,
            bool_or(deployed AND tag = 'DSV') AS dsv, bool_or(deployed AND tag = 'HMG') AS hmg,
            bool_or(deployed AND tag = 'PRD') AS prd,
            count(*) FILTER (deployed AND EXISTS (
                FROM packages q
                WHERE q.tag = p.tag AND q.release = p.release - 1 AND NOT q.deployed)) AS early
        FROM packages p GROUP BY major, version, schema_name)
    SELECT major, version, schema_name, dsv_status, hmg_status, prd_status,
        CASE WHEN NOT dsv THEN 'desenvolvimento' WHEN NOT hmg THEN 'homologacao'
            WHEN NOT prd THEN 'producao' END AS next_environment,
        (hmg AND NOT dsv) OR (prd AND NOT hmg) AS skipped_stage, early::INT AS out_of_order
    FROM lined_up"""

STATUS_BY_ENVIRONMENT = f"""
    WITH {_STATUS}
    SELECT environment, count(*) AS total, count(*) FILTER (stored = 'success') AS success,
        count(*) FILTER (run_id IS NULL) AS pending,
        count(*) FILTER (stored IN ('failed', 'rolled_back')) AS errors
    FROM deployments GROUP BY environment"""

RECENT_RUNS = """
    SELECT (row_number() OVER (ORDER BY applied_at DESC NULLS FIRST, id DESC))::INTEGER AS position,
        id, package_name, file_name, environment, status,
        strftime(applied_at, '%d/%m/%Y %H:%M') AS applied_text, applied_by
    FROM migrations QUALIFY position <= 50"""

LOGS_PER_PACKAGE = """
    SELECT package_name, count(DISTINCT m.id) AS runs, count(l.id) AS log_rows,
        log_rows > 0 AS has_logs
    FROM migrations m LEFT JOIN migration_logs l ON l.migration_id = m.id GROUP BY package_name"""

ENVIRONMENT_SPELLINGS = """
    SELECT environment, nfc_normalize(environment) AS composed, strip_accents(environment) AS slug,
        count(*) AS runs, count(DISTINCT package_name) AS packages,
        count(*) OVER (PARTITION BY strip_accents(environment)) AS spellings
    FROM migrations GROUP BY environment"""

REGISTER_RUNS = f"""
    WITH calls AS (
        SELECT * REPLACE ({_PLAIN} AS environment) FROM ledger_calls
        WHERE kind = 'register' AND package_name || file_name || environment IS NOT NULL)
    SELECT package_name, file_name, environment, id AS old_id, status, checksum, notes, created_at,
        updated_at
    FROM migrations
    UNION ALL
    SELECT package_name, file_name, environment, NULL, coalesce(status, 'pending'),
        sha256(package_name), message, {NOW}, {NOW}
    FROM calls ANTI JOIN migrations USING (package_name, file_name, environment)
    QUALIFY call_id = min(call_id) OVER (PARTITION BY package_name, file_name, environment)"""

APPEND_STEP_LOGS = """
    WITH newest AS (
        SELECT * FROM migrations
        QUALIFY row_number() OVER (PARTITION BY package_name ORDER BY created_at DESC, id DESC) = 1)
    SELECT c.call_id, c.package_name, coalesce(m.file_name, 'TEMP_LOG') AS file_name,
        coalesce(m.environment, 'unknown') AS environment, m.id AS stored_run_id,
        (SELECT coalesce(max(step_order), 0) FROM migration_logs WHERE migration_id = m.id)
            + row_number() OVER (PARTITION BY c.package_name ORDER BY c.call_id) AS step_order,
        coalesce(c.log_level, 'INFO') AS log_level, c.message AS log_message
    FROM ledger_calls c LEFT JOIN newest m ON m.package_name = c.package_name
    WHERE c.kind = 'log' AND c.package_name IS NOT NULL AND c.message IS NOT NULL"""

ROLL_BACK_RUNS = f"""
    WITH marked AS (
        SELECT *, EXISTS (
            FROM ledger_calls c WHERE c.kind = 'rollback' AND c.package_name = m.package_name
                AND c.file_name = m.file_name AND c.environment = m.environment) AS hit
        FROM migrations m)
    SELECT id, if(hit, 'rolled_back', status) AS status,
        if(hit, coalesce(notes, '') || ' | ROLLBACK APLICADO', notes) AS notes,
        if(hit, {NOW}, updated_at) AS updated_at
    FROM marked"""

FIX_ENVIRONMENT_NAMES = f"""
    WITH proposed AS (SELECT *, {_PLAIN} AS plain FROM migrations),
    judged AS (
        SELECT *, CASE WHEN plain = environment THEN 'unchanged'
            WHEN EXISTS (
                FROM migrations m WHERE m.package_name = p.package_name
                    AND m.file_name = p.file_name AND m.environment = p.plain) THEN 'conflict'
            ELSE 'recoded' END AS outcome
        FROM proposed p)
    SELECT id, if(outcome = 'recoded', plain, environment) AS environment, outcome,
        if(outcome = 'recoded', {NOW}, updated_at) AS updated_at
    FROM judged"""

ENVIRONMENT_FIX_IMPACT = f"""
    SELECT name AS environment,
        (SELECT count(*) FROM migrations m WHERE m.environment = name) AS runs_before,
        (SELECT count(DISTINCT package_name) FROM migrations m WHERE m.environment = name)
            AS packages_before,
        (SELECT count(*) FROM ({FIX_ENVIRONMENT_NAMES}) f WHERE f.environment = name) AS runs_after,
        (SELECT count(DISTINCT package_name) FROM ({FIX_ENVIRONMENT_NAMES}) f
            JOIN migrations USING (id) WHERE f.environment = name) AS packages_after
    FROM unnest(['produção', 'producao', 'homologação', 'homologacao']) names(name)
    WHERE runs_before + runs_after > 0"""

LEDGER_EXTRACT = """
    SELECT row_number() OVER (ORDER BY package_name, file_name, environment, id) AS position,
        package_name, file_name, environment, id, status, applied_at, applied_by,
        execution_time_ms, checksum, notes, created_at, updated_at
    FROM migrations"""
