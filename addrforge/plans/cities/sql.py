"""DuckDB SQL versions of the queries on stored cities."""

from addrforge.plans.sql import IS_FACE, filled, fold, strip

DEDUP_CITIES = """
    SELECT id, state_id, name, external_code,
        first(id) OVER (PARTITION BY state_id, name ORDER BY external_code NULLS LAST, id)
            AS kept_id,
        (SELECT count(*) FROM streets WHERE city_id = c.id) AS streets,
        (SELECT count(*) FROM postal_codes WHERE city_id = c.id) AS postal_codes,
        (SELECT count(*) FROM cities WHERE parent_city_id = c.id) AS districts
    FROM cities c QUALIFY id != kept_id"""

UNLINKED_DISTRICTS = rf"""
    WITH districts AS (
        SELECT id, state_id,
            trim(nullif(regexp_extract({strip("name")}, '\(([^)]+)\)$', 1), ''), ' ') AS seat_text
        FROM cities
        WHERE ibge_municipality_code IS NULL AND parent_city_id IS NULL AND seat_text IS NOT NULL),
    graded AS (
        SELECT d.id, d.seat_text, s.id AS seat_id,
            CASE WHEN s.id IS NULL THEN 4
                WHEN trim(s.name, ' ') != d.seat_text THEN 3
                WHEN s.ibge_municipality_code IS NULL OR s.parent_city_id IS NOT NULL THEN 2
                ELSE 1 END AS grade
        FROM districts d LEFT JOIN cities s
            ON s.state_id = d.state_id AND s.id != d.id
                AND {fold("s.name")} = {fold("d.seat_text")})
    SELECT id, seat_text, ['linkable', 'seat_not_ready', 'spelling', 'no_seat'][grade] AS reason,
        seat_id
    FROM graded QUALIFY row_number() OVER (PARTITION BY id ORDER BY grade, seat_id) = 1"""

CITY_ROOTS = """
    WITH RECURSIVE walk AS (
        SELECT id, id AS place, parent_city_id AS next, [id] AS seen FROM cities
        UNION ALL
        SELECT w.id, c.id, c.parent_city_id, list_append(w.seen, c.id)
        FROM walk w JOIN cities c ON c.id = w.next WHERE NOT list_contains(w.seen, c.id)),
    ends AS (SELECT * FROM walk WHERE next IS NULL OR next NOT IN (SELECT id FROM cities))
    SELECT c.id, e.place AS root_id, r.ibge_municipality_code AS root_code,
        (len(e.seen) - 1)::INTEGER AS depth,
        CASE WHEN e.id IS NULL THEN 'loop' WHEN e.next IS NULL THEN 'root' ELSE 'dangling' END
            AS outcome
    FROM cities c LEFT JOIN ends e ON e.id = c.id LEFT JOIN cities r ON r.id = e.place"""

MUNICIPALITY_ROLLUP = f"""
    WITH members AS (
        SELECT id AS city_id, if(ibge_municipality_code IS NULL, parent_city_id, id) AS seat
        FROM cities),
    roads AS (SELECT seat FROM streets JOIN members USING (city_id)),
    codes AS (SELECT * FROM postal_codes JOIN members USING (city_id))
    SELECT c.id AS city_id, c.ibge_municipality_code AS municipality_code, s.uf,
        (SELECT count(*) - 1 FROM members WHERE seat = c.id) AS districts,
        (SELECT count(*) FROM roads WHERE seat = c.id) AS streets,
        (SELECT count(*) FROM codes WHERE seat = c.id) AS postal_codes,
        (SELECT count(street_id) FROM codes WHERE seat = c.id) AS linked_codes,
        (SELECT count(DISTINCT {fold(filled("neighborhood_name"))}) FROM codes WHERE seat = c.id)
            AS neighborhoods
    FROM cities c LEFT JOIN states s ON s.id = c.state_id
    WHERE c.ibge_municipality_code IS NOT NULL"""

CHECK_GEOGRAPHY_REFERENCES = f"""
    SELECT 'city_state' AS rule, id::VARCHAR AS row_key, state_id AS reference
    FROM cities WHERE state_id NOT IN (SELECT id FROM states)
    UNION ALL
    SELECT 'city_parent', id::VARCHAR, parent_city_id
    FROM cities WHERE parent_city_id NOT IN (SELECT id FROM cities)
    UNION ALL
    SELECT 'street_city', id::VARCHAR, city_id
    FROM streets WHERE city_id NOT IN (SELECT id FROM cities)
    UNION ALL
    SELECT 'postal_city', cep, city_id FROM postal_codes
        WHERE city_id NOT IN (SELECT id FROM cities)
    UNION ALL
    SELECT 'postal_street', cep, street_id
    FROM postal_codes WHERE street_id IS NOT NULL AND street_id NOT IN (SELECT id FROM streets)
    UNION ALL
    SELECT 'postal_street_city', p.cep, p.street_id
    FROM postal_codes p JOIN streets s ON s.id = p.street_id AND s.city_id != p.city_id
    UNION ALL
    SELECT 'face_city', id::VARCHAR, municipality_code FROM cartography_features f
    WHERE {IS_FACE} AND municipality_code IS NOT NULL
        AND NOT EXISTS (FROM cities WHERE ibge_municipality_code = f.municipality_code)"""

REPAIR_CITY_REFERENCES = f"""
    WITH gone AS (SELECT id, kept_id FROM ({DEDUP_CITIES})),
    placed AS (
        SELECT s.id, coalesce(kept_id, city_id) AS city_id, street_type, name,
            kept_id IS NOT NULL AS moved
        FROM streets s LEFT JOIN gone g ON g.id = city_id),
    merged AS (
        SELECT *,
            if(bool_or(moved) OVER alike, first(id) OVER (alike ORDER BY moved, id), id) AS kept
        FROM placed WINDOW alike AS (PARTITION BY city_id, street_type, name))
    SELECT 'cities' AS table_name, id::VARCHAR AS row_key, 'removed' AS effect, kept_id AS city_id,
        NULL::BIGINT AS street_id
    FROM gone
    UNION ALL SELECT 'cities', c.id::VARCHAR, 'updated', nullif(kept_id, c.id), NULL
    FROM cities c JOIN gone g ON g.id = parent_city_id WHERE c.id NOT IN (SELECT id FROM gone)
    UNION ALL SELECT 'streets', id::VARCHAR, if(kept = id, 'updated', 'removed'), city_id,
        nullif(kept, id)
    FROM merged WHERE moved OR kept != id
    UNION ALL SELECT 'postal_codes', cep, 'updated', coalesce(kept_id, p.city_id),
        coalesce(kept, street_id)
    FROM postal_codes p LEFT JOIN gone g ON g.id = p.city_id LEFT JOIN merged m ON m.id = street_id
    WHERE kept_id IS NOT NULL OR kept != street_id"""
