"""DuckDB SQL equivalents of the postal queries."""

from addrforge.plans.sql import STAGED, LATEST_USABLE, filled, fold, strip

CLEAN_POSTAL_ROWS = f"""
    WITH {STAGED}
    SELECT row_no, code AS cep, city AS city_code, coalesce({strip("street")}, '') AS street,
        {filled("complement")} AS complement, {filled("neighborhood")} AS neighborhood
    FROM staged WHERE valid"""

QUARANTINE_POSTAL_ROWS = f"""
    WITH {LATEST_USABLE}
    SELECT s.row_no, s.file_path, s.code AS cep,
        CASE WHEN s.inactive THEN 'inactive' WHEN s.city IS NULL THEN 'bad_city_code'
            WHEN s.city_id IS NULL THEN 'unknown_city' ELSE 'superseded' END AS reason,
        w.row_no AS winner_row_no
    FROM staged s LEFT JOIN winners w ON w.cep = s.code
    WHERE s.row_no IS DISTINCT FROM w.row_no"""

POSTAL_CHANGE_FEED = f"""
    WITH {LATEST_USABLE}
    SELECT w.cep, if(p.cep IS NULL, 'insert', 'update') AS change, w.row_no,
        p.city_id AS old_city_id, w.city_id AS new_city_id,
        p.neighborhood_name AS old_neighborhood, w.neighborhood_name AS new_neighborhood,
        p.complement_hint AS old_complement, w.complement_hint AS new_complement
    FROM winners w LEFT JOIN postal_codes p ON p.cep = w.cep
    WHERE old_city_id IS DISTINCT FROM new_city_id
        OR old_neighborhood IS DISTINCT FROM new_neighborhood
        OR old_complement IS DISTINCT FROM new_complement"""

POSTAL_CODE_HISTORY = f"""
    WITH {STAGED},
    tidied AS (
        SELECT code AS cep, row_no, city AS city_code, {filled("street")} AS street,
            {filled("neighborhood")} AS neighborhood, {filled("complement")} AS complement,
            NOT inactive AS is_active
        FROM staged WHERE city IS NOT NULL),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY cep ORDER BY row_no) - row_number() OVER (
            PARTITION BY cep, city_code, street, neighborhood, complement, is_active
            ORDER BY row_no) AS island
        FROM tidied),
    versions AS (
        SELECT * EXCLUDE (row_no), min(row_no) AS from_row_no, count(*) AS row_count
        FROM islands GROUP BY ALL)
    SELECT cep, row_number() OVER by_code AS version, city_code, street, neighborhood, complement,
        is_active, from_row_no, lead(from_row_no) OVER by_code AS to_row_no, row_count
    FROM versions WINDOW by_code AS (PARTITION BY cep ORDER BY from_row_no)"""

CONFLICTING_POSTAL_CODES = f"""
    WITH {STAGED},
    counted AS (SELECT *, count(*) OVER (PARTITION BY code, city) AS n FROM staged WHERE valid)
    SELECT code AS cep, count(*) AS row_count, count(DISTINCT city) AS city_codes,
        first(city ORDER BY row_no DESC) AS last_city_code,
        first(city ORDER BY n DESC, city) AS top_city_code, max(n) AS top_rows
    FROM counted GROUP BY code HAVING city_codes > 1"""

RETIRED_POSTAL_CODES = f"""
    WITH {STAGED},
    final_run AS (
        SELECT * FROM staged s
        WHERE NOT EXISTS (FROM staged WHERE code = s.code AND row_no >= s.row_no AND NOT inactive)
        QUALIFY row_no = min(row_no) OVER (PARTITION BY code))
    SELECT p.cep, p.city_id, if(f.code IS NULL, 'not_delivered', 'inactive') AS reason,
        f.row_no AS since_row_no, f.received_at AS since_received_at
    FROM postal_codes p LEFT JOIN final_run f ON f.code = p.cep
    WHERE f.code IS NOT NULL OR p.cep NOT IN (SELECT code FROM staged)"""

POSTAL_COVERAGE_BY_STATE = f"""
    WITH {STAGED},
    ranked AS (
        SELECT *, 1 = row_number() OVER (
            PARTITION BY state_id, name ORDER BY external_code NULLS LAST, id) AS kept
        FROM cities),
    located AS (
        SELECT row_no, code, city,
            (SELECT min(id) FROM ranked WHERE kept AND external_code = s.city) AS id
        FROM staged s WHERE valid),
    won AS (
        SELECT id, state_id FROM located JOIN ranked USING (id)
        QUALIFY row_no = max(row_no) OVER (PARTITION BY code)),
    lost AS (
        SELECT DISTINCT row_no, state_id
        FROM located l JOIN ranked r ON r.external_code = l.city WHERE l.id IS NULL)
    SELECT uf,
        (SELECT count(*) FROM ranked WHERE kept AND state_id = s.id) AS cities,
        (SELECT count(DISTINCT won.id) FROM won WHERE state_id = s.id) AS covered_cities,
        (SELECT count(*) FROM won WHERE state_id = s.id) AS postal_codes,
        (SELECT count(*) FROM lost WHERE state_id = s.id) AS lost_rows
    FROM states s"""

POSTAL_RANGES = """
    WITH islands AS (
        SELECT cep, city_id, row_number() OVER (ORDER BY cep)
            - row_number() OVER (PARTITION BY city_id ORDER BY cep) AS island
        FROM postal_codes)
    SELECT min(cep) AS first_cep, max(cep) AS last_cep, city_id, count(*) AS codes
    FROM islands GROUP BY city_id, island"""

ADDRESS_DIRECTORY = """
    SELECT p.cep, if(t.street_type = '', t.name, t.street_type || ' ' || t.name) AS street,
        p.neighborhood_name, p.complement_hint, c.name AS city_name,
        if(m.id IS NULL, c.name, m.name) AS municipality_name,
        if(m.id IS NULL, c.ibge_municipality_code, m.ibge_municipality_code) AS municipality_code,
        s.uf
    FROM postal_codes p
    LEFT JOIN streets t ON t.id = p.street_id
    LEFT JOIN cities c ON c.id = p.city_id
    LEFT JOIN cities m ON m.id = c.parent_city_id
    LEFT JOIN states s ON s.id = c.state_id"""

CANONICAL_NEIGHBORHOODS = f"""
    WITH named AS (
        SELECT *, {fold("neighborhood_name")} AS name_key,
            count(*) OVER (PARTITION BY city_id, neighborhood_name) AS n
        FROM postal_codes WHERE {filled("neighborhood_name")} IS NOT NULL)
    SELECT city_id, name_key, first(neighborhood_name ORDER BY n DESC, neighborhood_name) AS name,
        count(DISTINCT neighborhood_name) AS spellings, count(*) AS postal_codes,
        min(cep) AS first_cep, max(cep) AS last_cep
    FROM named GROUP BY city_id, name_key"""

# Exact counts for the values that ``approx_postal_counts`` estimates.
EXACT_POSTAL_COUNTS = f"""
    WITH {STAGED}
    SELECT if(grouping(uf) = 1, 'ALL', uf) AS uf, grouping(uf) = 1 AS is_total,
        count(*) AS valid_rows, count(DISTINCT code) AS approx_codes,
        count(DISTINCT city || ' ' || {filled("street")}) AS approx_streets
    FROM staged WHERE valid GROUP BY ROLLUP (staged.uf)"""

PUBLISH_POSTAL_CODES = """
    SELECT cep, city_id, street_id, neighborhood_name, complement_hint, updated_at
    FROM postal_codes"""
