"""DuckDB SQL for the queries on the stored cartography features."""

from addrforge.plans.sql import IS_FACE, filled, fold, json_object

_IS_LINE = "geom.type IN ('LineString', 'MultiLineString')"

_FEATURES = f"""
    strung AS (
        SELECT *, coalesce(flatten(geom.coordinates), []) AS points FROM cartography_features),
    features AS (
        SELECT *, len(points) > 0
            AND len([p FOR p IN points IF abs(p[1]) <= 180 AND abs(p[2]) <= 90]) = len(points)
            AS sound
        FROM strung),
    faces AS (SELECT * FROM features WHERE {IS_FACE} AND sound AND municipality_code IS NOT NULL)"""

_SEGMENTS = f"""{_FEATURES},
    lines AS (
        SELECT id, municipality_code, unnest(geom.coordinates) AS line
        FROM features WHERE {IS_FACE} AND sound AND {_IS_LINE}),
    segments AS (
        SELECT id, line[i][1] AS x1, line[i][2] AS y1, line[i + 1][1] AS x2, line[i + 1][2] AS y2
        FROM (SELECT *, unnest(range(1, len(line))) AS i FROM lines))"""

# Per-face lengths, summed by ``STREET_LENGTHS`` and ranked by ``face_length_quantiles``.
FACE_LENGTHS = f"""
    WITH {_SEGMENTS}
    SELECT id, municipality_code, name, coalesce((
        SELECT sum(2 * 6371008.8 * asin(sqrt(sin(radians(y2 - y1) / 2) ^ 2
            + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2)))
        FROM segments WHERE id = f.id), 0) AS metres
    FROM faces f WHERE {_IS_LINE}"""

STREET_LENGTHS = f"""
    SELECT municipality_code, name, count(*) AS faces, sum(metres) AS length_m,
        max(metres) AS longest_m
    FROM ({FACE_LENGTHS}) WHERE {filled("name")} IS NOT NULL GROUP BY ALL"""

CHECK_GEOMETRIES = f"""
    WITH {_FEATURES},
    judged AS (
        SELECT id, layer_key, municipality_code,
            CASE WHEN geom.coordinates IS NULL THEN 'missing'
                WHEN len(points) = 0 THEN 'empty'
                WHEN NOT sound THEN 'out_of_range'
                WHEN {_IS_LINE} AND list_min([coalesce(len(l), 0) FOR l IN geom.coordinates]) < 2
                    THEN 'short_line'
                WHEN {_IS_LINE} AND list_min([len(list_distinct(l)) FOR l IN geom.coordinates]) = 1
                    THEN 'zero_length' END AS problem,
            len(points)::INTEGER AS positions
        FROM features)
    SELECT * FROM judged WHERE problem IS NOT NULL"""

DUPLICATE_FEATURE_KEYS = """
    SELECT layer_key, external_key, count(*) AS copies, count(DISTINCT name) AS distinct_names,
        min(id) AS first_id, max(id) AS last_id
    FROM cartography_features GROUP BY layer_key, external_key HAVING copies > 1"""

PROFILE_FEATURE_PROPERTIES = f"""
    WITH objects AS (
        SELECT layer_key, municipality_code, {json_object("properties")} AS doc,
            count(*) OVER (PARTITION BY layer_key) AS total
        FROM cartography_features WHERE doc IS NOT NULL),
    members AS (SELECT *, unnest(json_keys(doc)) AS property FROM objects)
    SELECT layer_key, property,
        CASE json_type(doc, '/' || replace(replace(property, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS features, count(DISTINCT municipality_code) AS municipalities,
        count(*) / max(total) AS share
    FROM members GROUP BY ALL"""

MUNICIPALITY_EXTENTS = f"""
    WITH {_FEATURES},
    counts AS (
        SELECT layer_key, municipality_code, count(*) AS features,
            count(*) FILTER (sound) AS sound_features
        FROM features WHERE municipality_code IS NOT NULL GROUP BY ALL),
    boxes AS (
        SELECT layer_key, municipality_code, min(p[1]) AS min_lon, min(p[2]) AS min_lat,
            max(p[1]) AS max_lon, max(p[2]) AS max_lat, avg(p[1]) AS mean_lon, avg(p[2]) AS mean_lat
        FROM (SELECT layer_key, municipality_code, unnest(points) AS p FROM features WHERE sound)
        GROUP BY ALL)
    SELECT * FROM counts LEFT JOIN boxes USING (layer_key, municipality_code)"""

_STREET_LABEL = fold("t.street_type || ' ' || t.name")

STREET_FACE_COVERAGE = f"""
    WITH listed AS (
        SELECT DISTINCT c.ibge_municipality_code AS municipality_code, {_STREET_LABEL} AS label,
            true AS on_list
        FROM streets t JOIN cities c ON c.id = t.city_id),
    mapped AS (
        SELECT DISTINCT municipality_code, {fold("name")} AS label, true AS on_map
        FROM cartography_features WHERE {IS_FACE})
    SELECT municipality_code, count(*) FILTER (on_list AND on_map) AS in_both,
        count(*) FILTER (on_map IS NULL) AS only_streets,
        count(*) FILTER (on_list IS NULL) AS only_faces
    FROM listed FULL JOIN mapped USING (municipality_code, label)
    WHERE municipality_code IS NOT NULL AND label != '' GROUP BY ALL"""

GEOCODE_POSTAL_CODES = f"""
    WITH {_FEATURES},
    spots AS (
        SELECT municipality_code AS code, nullif({fold("name")}, '') AS label,
            list_avg([p[1] FOR p IN points]) AS x, list_avg([p[2] FOR p IN points]) AS y
        FROM faces),
    near AS (SELECT code, label, count(*) AS n, avg(x) AS x, avg(y) AS y FROM spots GROUP BY ALL),
    wide AS (SELECT code, count(*) AS n, avg(x) AS x, avg(y) AS y FROM spots GROUP BY ALL),
    addresses AS (
        SELECT p.cep, coalesce(c.ibge_municipality_code, m.ibge_municipality_code) AS code,
            {_STREET_LABEL} AS label
        FROM postal_codes p
        LEFT JOIN streets t ON t.id = p.street_id
        LEFT JOIN cities c ON c.id = p.city_id
        LEFT JOIN cities m ON m.id = c.parent_city_id)
    SELECT cep, a.code AS municipality_code,
        CASE WHEN near.n > 0 THEN 'street' WHEN wide.n > 0 THEN 'municipality' ELSE 'none' END
            AS level,
        coalesce(near.n, wide.n, 0) AS faces, coalesce(near.x, wide.x) AS lon,
        coalesce(near.y, wide.y) AS lat
    FROM addresses a
    LEFT JOIN near ON near.code = a.code AND near.label = a.label
    LEFT JOIN wide ON wide.code = a.code"""

NEAREST_FACE = f"""
    WITH {_SEGMENTS},
    spots AS (
        SELECT id AS point_id, points[1][1] AS x, points[1][2] AS y, cos(radians(y)) AS k
        FROM features WHERE layer_key = 'address_points' AND sound),
    pairs AS (
        SELECT point_id, id, (x1 - x) * k AS ax, y1 - y AS ay, (x2 - x1) * k AS dx, y2 - y1 AS dy,
            least(1, greatest(0, -(ax * dx + ay * dy) / nullif(dx * dx + dy * dy, 0))) AS t,
            111195 * sqrt((ax + t * dx) ^ 2 + (ay + t * dy) ^ 2) AS metres
        FROM spots JOIN segments ON y BETWEEN least(y1, y2) - 0.01 AND greatest(y1, y2) + 0.01),
    ties AS (
        SELECT *, min(metres) OVER (PARTITION BY point_id) AS distance_m FROM pairs
        QUALIFY distance_m <= 100 AND metres <= distance_m + 0.001),
    best AS (SELECT point_id, distance_m, min(id) AS face_id FROM ties GROUP BY ALL)
    SELECT point_id, face_id, f.name, distance_m
    FROM spots LEFT JOIN best USING (point_id) LEFT JOIN cartography_features f ON f.id = face_id"""

EXPORT_FACE_FILES = f"""
    WITH {_FEATURES}
    SELECT municipality_code, municipality_code || '_faces_de_logradouros_2022.json' AS file_name,
        count(*) AS features, count(*) FILTER ({_IS_LINE}) AS line_features,
        sum(len(points))::BIGINT AS positions,
        arg_min(points[1][1], id) AS first_lon, arg_min(points[1][2], id) AS first_lat
    FROM faces
    WHERE municipality_code BETWEEN 1000000 AND 9999999
        AND ({_IS_LINE} OR geom.type IN ('Point', 'MultiPoint'))
    GROUP BY municipality_code"""
