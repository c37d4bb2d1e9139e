"""Reference SQL (DuckDB dialect) for raster jobs that need no decoding."""

DUPLICATE_LAYER_PIXELS_SQL = """
WITH s AS (SELECT doc_id, layer_key,
                  list(DISTINCT {'c': channel_id, 'w': width, 'h': height, 'k': compression, 'd': data}
                       ORDER BY {'c': channel_id, 'w': width, 'h': height, 'k': compression, 'd': data}) AS sig,
                  bool_or(width > 0 AND height > 0) AS nonempty
           FROM layer_planes WHERE layer_key >= 0 GROUP BY doc_id, layer_key),
g AS (SELECT sig, count(*) AS group_size, arg_min(doc_id, (doc_id, layer_key)) AS rep_doc_id,
             arg_min(layer_key, (doc_id, layer_key)) AS rep_layer_key FROM s WHERE nonempty GROUP BY sig HAVING count(*) >= 2)
SELECT s.doc_id, s.layer_key, g.group_size, g.rep_doc_id, g.rep_layer_key FROM s JOIN g USING (sig) WHERE s.nonempty"""
