"""Reference SQL (DuckDB dialect) for the catalog jobs, over views named
like the corpus tables.  Tests run it next to the Spark jobs and compare.

These statements use plain windows and an interval join; they are the
readable statement of each result, not the scalable plan.
"""

# Balanced documents and their layers with nest, level, display name and path form.
_TREE = """
WITH l AS (
  SELECT *, coalesce(nullif(name_unicode, ''), name_legacy) AS dname,
         lower(replace(coalesce(nullif(name_unicode, ''), name_legacy), '/', '_')) AS pf,
         CASE layer_type WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS delta
  FROM doc_layers),
r AS (SELECT *, sum(delta) OVER (PARTITION BY doc_id ORDER BY layer_idx ROWS UNBOUNDED PRECEDING) AS nest FROM l),
bal AS (SELECT doc_id FROM r GROUP BY doc_id HAVING min(nest) >= 0 AND sum(delta) = 0),
t AS (SELECT r.*, CASE WHEN layer_type = 2 THEN nest + 1 ELSE nest END AS lvl FROM r JOIN bal USING (doc_id)),
br AS (SELECT doc_id, layer_idx, layer_type,
              max(CASE WHEN layer_type = 1 THEN layer_idx END)
                OVER (PARTITION BY doc_id, lvl ORDER BY layer_idx ROWS UNBOUNDED PRECEDING) AS start
       FROM t WHERE layer_type IN (1, 2)),
folders AS (SELECT t.doc_id, t.layer_idx AS fidx, t.pf AS fpf, t.layer_id AS fid, br.start
            FROM t JOIN br USING (doc_id, layer_idx) WHERE t.layer_type = 2),
anc AS (SELECT t.doc_id, t.layer_idx, f.fidx, f.fpf, f.fid
        FROM t JOIN folders f ON f.doc_id = t.doc_id AND f.start <= t.layer_idx AND t.layer_idx < f.fidx),
dirs AS (SELECT t.doc_id, t.layer_idx,
                'root/' || coalesce(string_agg(anc.fpf || '/', '' ORDER BY anc.fidx DESC), '') AS dir,
                count(anc.fidx) AS depth, min(anc.fidx) AS parent_index
         FROM t LEFT JOIN anc USING (doc_id, layer_idx) GROUP BY t.doc_id, t.layer_idx),
keys AS (SELECT t.doc_id, d.dir, t.pf AS leaf, t.layer_idx, t.layer_id, t."right" - t."left" AS width,
                t.bottom - t.top AS height, t.dname
         FROM t JOIN dirs d USING (doc_id, layer_idx) WHERE t.layer_type = 0),
cat AS (SELECT doc_id, dir, leaf, min(layer_idx) AS layer_idx, arg_min(layer_id, layer_idx) AS layer_id,
               arg_min(width, layer_idx) AS width, arg_min(height, layer_idx) AS height,
               count(*) - 1 AS shadowed
        FROM keys GROUP BY doc_id, dir, leaf)
"""

ASSET_CATALOG_SQL = _TREE + "SELECT * FROM cat"

GROUP_SPANS_SQL = _TREE + """
SELECT t.doc_id, t.layer_idx, coalesce(f.start, t.layer_idx) AS start,
       t.layer_idx - coalesce(f.start, t.layer_idx) + 1 AS count
FROM t LEFT JOIN folders f ON f.doc_id = t.doc_id AND f.fidx = t.layer_idx"""

LAYER_HIERARCHY_SQL = _TREE + """
SELECT d.doc_id, d.layer_idx, coalesce(d.parent_index, -1) AS parent_index, f.fid AS group_layer_id,
       d.depth::INT AS depth
FROM dirs d LEFT JOIN folders f ON f.doc_id = d.doc_id AND f.fidx = d.parent_index"""

LAYER_PATHS_SQL = _TREE + """
SELECT t.doc_id, t.layer_idx, t.layer_type, d.dir, t.pf AS leaf FROM t JOIN dirs d USING (doc_id, layer_idx)"""

NAME_COLLISIONS_SQL = _TREE + """
SELECT k.doc_id, k.layer_idx, k.dir, k.leaf, c.layer_idx AS winner_idx, k.dname AS name
FROM keys k JOIN cat c USING (doc_id, dir, leaf) WHERE k.layer_idx <> c.layer_idx"""

UNREACHABLE_ASSETS_SQL = _TREE + """,
ids AS (SELECT doc_id, layer_id, min(layer_idx) AS id_idx FROM doc_layers WHERE layer_type = 0 GROUP BY ALL)
SELECT c.doc_id, c.dir, c.leaf, c.layer_idx, c.layer_id,
       coalesce(c.layer_id >= 0 AND ids.id_idx = c.layer_idx, false) AS id_reachable
FROM cat c LEFT JOIN ids USING (doc_id, layer_id) WHERE contains(c.leaf, '.')"""

EMPTY_FOLDERS_SQL = _TREE + """
SELECT f.doc_id, f.fidx AS layer_idx, t.dname AS name, (f.fidx - f.start - 1)::INT AS descendants
FROM folders f JOIN t ON t.doc_id = f.doc_id AND t.layer_idx = f.fidx
WHERE NOT EXISTS (SELECT 1 FROM t n WHERE n.doc_id = f.doc_id AND n.layer_type = 0
                  AND n.layer_idx > f.start AND n.layer_idx < f.fidx)"""

LIST_DIRECTORIES_SQL = _TREE + """
SELECT doc_id, dir, list(leaf || '.bmp' ORDER BY encode(leaf)::BLOB) AS entries FROM cat GROUP BY doc_id, dir
UNION ALL
SELECT doc_id, 'id/' AS dir, list(layer_id::VARCHAR || '.bmp' ORDER BY layer_id) AS entries
FROM (SELECT DISTINCT doc_id, layer_id FROM doc_layers WHERE layer_type = 0) GROUP BY doc_id"""

ASSIGN_LAYER_IDS_SQL = """
WITH m AS (SELECT doc_id, greatest(0, max(layer_id)) AS m, count(*) FILTER (WHERE layer_id = -1) AS assigned
           FROM doc_layers GROUP BY doc_id)
SELECT l.doc_id, l.layer_idx,
       (m.m + row_number() OVER (PARTITION BY l.doc_id ORDER BY l.layer_idx))::INT AS new_layer_id, m.assigned
FROM doc_layers l JOIN m USING (doc_id) WHERE l.layer_id = -1"""

# Asset references split into document name and inner path.
_REFS = """,
u AS (SELECT ref_id, uri, lower(uri) AS lu FROM asset_refs),
s AS (SELECT *, CASE WHEN starts_with(lu, 'psd://') THEN lu[7:] END AS rest FROM u),
p AS (SELECT *, CASE WHEN strpos(rest, '/') > 0 THEN rest[:strpos(rest, '/') - 1] END AS doc_name,
             CASE WHEN strpos(rest, '/') > 0 THEN rest[strpos(rest, '/') + 1:] END AS inner_path FROM s),
m AS (SELECT p.*, d.doc_id FROM p JOIN image_docs d USING (doc_name)),
by_id AS (SELECT m.ref_id, m.uri, m.doc_id, l.layer_id, min(l.layer_idx) AS layer_idx
          FROM m JOIN doc_layers l ON l.doc_id = m.doc_id AND l.layer_type = 0
           AND starts_with(m.inner_path, 'id/') AND regexp_matches(m.inner_path[4:], '^[0-9]+\\.bmp$')
           AND TRY_CAST(regexp_extract(m.inner_path[4:], '^([0-9]+)\\.bmp$', 1) AS INTEGER) = l.layer_id
          GROUP BY ALL),
pp AS (SELECT m.*, regexp_extract(inner_path, '^(.*/)?([^/]*)$', 1) AS dir,
              regexp_extract(inner_path, '^(.*/)?([^/]*)$', 2) AS file
       FROM m WHERE NOT starts_with(inner_path, 'id/')),
by_path AS (SELECT pp.ref_id, pp.uri, pp.doc_id, c.dir, c.leaf, c.layer_idx
            FROM pp JOIN cat c ON c.doc_id = pp.doc_id AND c.dir = pp.dir
             AND regexp_matches(pp.file, '^[^.]*\\.bmp$') AND c.leaf = regexp_extract(pp.file, '^([^.]*)\\.bmp$', 1)),
live AS (SELECT ref_id, uri, doc_id, layer_idx FROM by_path UNION ALL SELECT ref_id, uri, doc_id, layer_idx FROM by_id)
"""

RESOLVE_PATHS_SQL = _TREE + _REFS + "SELECT ref_id, doc_id, dir, leaf, layer_idx FROM by_path"

RESOLVE_IDS_SQL = _TREE + _REFS + "SELECT ref_id, doc_id, layer_id, layer_idx FROM by_id"

CHECK_REFERENCES_SQL = _TREE + _REFS + """
SELECT ref_id, uri, 'live' AS status, doc_id, layer_idx FROM live
UNION ALL
SELECT ref_id, uri, 'dangling', NULL::BIGINT, NULL::INT FROM asset_refs WHERE ref_id NOT IN (SELECT ref_id FROM live)"""

UNUSED_ASSETS_SQL = _TREE + _REFS + """
SELECT doc_id, dir, leaf, layer_idx FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.doc_id = c.doc_id AND live.layer_idx = c.layer_idx)"""
