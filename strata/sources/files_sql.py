"""Reference SQL (DuckDB dialect) for the raw-file jobs.  Bytes are read as
hex strings: the byte at offset o is substr(hex, 2 * o + 1, 2)."""

READ_FILE_HEADERS_SQL = """
WITH f AS (SELECT path, octet_length(content) AS len, hex(content) AS h FROM doc_files),
g AS (SELECT path, len::BIGINT AS length, substr(h, 1, 8) AS signature_hex,
             CASE WHEN len >= 26 THEN TRY_CAST('0x' || substr(h, 9, 4) AS INT) END AS version,
             CASE WHEN len >= 26 THEN ('0x' || substr(h, 25, 4))::INT END AS channels,
             CASE WHEN len >= 26 THEN ('0x' || substr(h, 29, 8))::BIGINT END AS height,
             CASE WHEN len >= 26 THEN ('0x' || substr(h, 37, 8))::BIGINT END AS width,
             CASE WHEN len >= 26 THEN ('0x' || substr(h, 45, 4))::INT END AS depth,
             CASE WHEN len >= 26 THEN ('0x' || substr(h, 49, 4))::INT END AS color_mode FROM f)
SELECT *, coalesce(length BETWEEN 26 AND 2147483646 AND signature_hex = '38425053' AND version = 1, false) AS valid FROM g"""

DUPLICATE_FILES_SQL = """
WITH g AS (SELECT content, count(*) AS group_size, min(path) AS first_path FROM doc_files GROUP BY content HAVING count(*) >= 2)
SELECT f.path, f.length, g.group_size, g.first_path FROM doc_files f JOIN g USING (content)"""

INGEST_FILES_SQL = """
WITH f AS (SELECT path, octet_length(content) AS len, hex(content) AS h FROM doc_files),
a AS (SELECT *, CASE WHEN len >= 30 AND substr(h, 1, 8) = '38425053' AND len < 2147483647
                    THEN TRY_CAST('0x' || substr(h, 9, 4) AS INT) = 1 ELSE false END AS head_ok FROM f),
b AS (SELECT *, CASE WHEN head_ok THEN 30 + ('0x' || substr(h, 53, 8))::BIGINT END AS p1 FROM a),
c AS (SELECT *, CASE WHEN p1 + 4 <= len THEN p1 + 4 + TRY_CAST('0x' || substr(h, 2 * p1 + 1, 8) AS BIGINT) END AS p2 FROM b),
d AS (SELECT *, CASE WHEN p2 + 4 <= len THEN TRY_CAST('0x' || substr(h, 2 * p2 + 1, 8) AS BIGINT) END AS lm FROM c),
e AS (SELECT *, coalesce(p2 + 4 + lm <= len, false) AS ok,
             CASE WHEN lm >= 4 AND TRY_CAST('0x' || substr(h, 2 * (p2 + 4) + 1, 8) AS BIGINT) > 0 AND lm >= 6
                  THEN abs(CASE WHEN ('0x' || substr(h, 2 * (p2 + 8) + 1, 4))::INT >= 32768
                                THEN ('0x' || substr(h, 2 * (p2 + 8) + 1, 4))::INT - 65536
                                ELSE ('0x' || substr(h, 2 * (p2 + 8) + 1, 4))::INT END)
                  ELSE 0 END AS lc FROM d)
SELECT path, CASE WHEN ok THEN 'loaded' ELSE 'error' END AS status,
       lower(regexp_extract(path, '[^/]*$')) AS doc_name,
       CASE WHEN ok THEN ('0x' || substr(h, 37, 8))::INT END AS width,
       CASE WHEN ok THEN ('0x' || substr(h, 29, 8))::INT END AS height,
       CASE WHEN ok THEN ('0x' || substr(h, 45, 4))::INT END AS depth,
       CASE WHEN ok THEN ('0x' || substr(h, 49, 4))::INT END AS color_mode,
       CASE WHEN ok THEN lc END::INT AS layer_count FROM e"""
