"""DuckDB SQL for the queries whose result SQL can state. The tests compare the two."""

LINE_DEDUP_KEEP_FIRST = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM numbered),
judged AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
  FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TOP_INTEGER_INNER_PRODUCTS = """
WITH scaled AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM scaled q JOIN scaled c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
  (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
  vec_id, score
FROM scored QUALIFY rank <= 5
"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    sha1(coalesce(html, '')) AS payload_digest,
    CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END
      AS refers_to
  FROM pages)
SELECT page_id, payload_bytes, payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
numbered AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS total
  FROM split),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM numbered QUALIFY n <= greatest(total - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS overlap
  FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
  SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
  WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)),
reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
  min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
