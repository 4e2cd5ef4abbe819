"""DuckDB SQL versions of the street queries."""

from addrforge.functions.addresses import STREET_TYPES
from addrforge.plans.sql import STAGED, filled, fold, strip

_REST = f"ltrim({strip('text[length(prefix) + 1:]')}, ',.;-')"

_SPLIT = f"""{STAGED},
    texts AS (SELECT row_no, valid, coalesce({strip("street")}, '') AS text FROM staged),
    prefixed AS (
        SELECT *, (
            SELECT arg_max(kind, length(kind)) FROM unnest({list(STREET_TYPES)}) kinds(kind)
            WHERE upper(left(text, length(kind))) = upper(kind)
                AND substr(text, length(kind) + 1, 1) IN ('', ' ', chr(9), ',', '.', ';', '-')
        ) AS prefix
        FROM texts),
    split AS (
        SELECT row_no, valid, coalesce(trim(prefix, ' '), '') AS street_type,
            left(coalesce({filled(_REST)}, text), 255) AS street_name
        FROM prefixed)"""

SPLIT_STREET_TYPES = f"WITH {_SPLIT} SELECT row_no, street_type, street_name FROM split"

FREQUENT_STREET_NAMES = f"""
    WITH {_SPLIT},
    names AS (SELECT {fold("street_name")} AS name_key FROM split WHERE valid AND name_key != '')
    SELECT name_key, count(*) AS approx_rows, (SELECT count(*) FROM names) AS total_rows
    FROM names GROUP BY name_key HAVING count(*) * 1000 >= (SELECT count(*) FROM names)"""

SIMILAR_STREET_PAIRS = f"""
    WITH names AS (SELECT id, city_id, {fold("name")} AS text FROM streets),
    grams AS (
        SELECT DISTINCT id, city_id, substr(text, unnest(range(1, length(text) - 1)), 3) AS gram
        FROM names),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM grams)
    SELECT a.id AS left_id, b.id AS right_id, a.city_id,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.city_id = b.city_id AND a.gram = b.gram AND a.id < b.id
    GROUP BY a.id, b.id, a.city_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

MERGE_STREET_SPELLINGS = f"""
    SELECT id, city_id, street_type, name, first(id) OVER same AS kept_id,
        first(name) OVER same AS kept_name,
        (SELECT count(*) FROM postal_codes WHERE street_id = s.id) AS moved_codes
    FROM streets s
    WINDOW same AS (
        PARTITION BY city_id, {fold("name")},
            regexp_replace({fold("street_type")}, '^av[.]?$', 'avenida')
        ORDER BY id)
    QUALIFY id != kept_id"""
