"""Reference SQL (DuckDB dialect) for the editors, over views named like the
corpus tables."""

_E = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM layer_edits),
n AS (SELECT doc_id, count(*) AS n, max(layer_key) AS max_key FROM doc_layers GROUP BY doc_id)
"""

RENAME_LAYERS_SQL = _E + """,
w AS (SELECT doc_id, layer_idx, arg_max(edit_seq, (edit_seq, edit_id)) AS edit_seq, arg_max(name, (edit_seq, edit_id)) AS name
      FROM e WHERE action = 'rename' AND name IS NOT NULL GROUP BY ALL)
SELECT w.doc_id, w.layer_idx, w.edit_seq, l.doc_id IS NOT NULL AS ok, CASE WHEN l.doc_id IS NOT NULL THEN w.name END AS name
FROM w LEFT JOIN doc_layers l USING (doc_id, layer_idx)"""

UPDATE_LAYER_PROPERTIES_SQL = _E + """,
w AS (SELECT doc_id, layer_idx,
        arg_max(opacity, (edit_seq, edit_id)) FILTER (WHERE action = 'set_opacity' AND opacity IS NOT NULL) AS op,
        arg_max(opacity, (edit_seq, edit_id)) FILTER (WHERE action = 'set_fill_opacity' AND opacity IS NOT NULL) AS fop,
        arg_max(clipping, (edit_seq, edit_id)) FILTER (WHERE action = 'set_clipping' AND clipping IS NOT NULL) AS clip,
        arg_max(visible, (edit_seq, edit_id)) FILTER (WHERE action = 'set_visible' AND visible IS NOT NULL) AS vis
      FROM e WHERE action IN ('set_opacity', 'set_fill_opacity', 'set_clipping', 'set_visible') GROUP BY ALL)
SELECT w.doc_id, w.layer_idx, l.doc_id IS NOT NULL AS ok,
       CASE WHEN l.doc_id IS NOT NULL THEN coalesce(CASE WHEN op IS NOT NULL THEN least(greatest(op, 0), 255) END, l.opacity) END AS opacity,
       CASE WHEN l.doc_id IS NOT NULL THEN coalesce(CASE WHEN fop IS NOT NULL THEN least(greatest(fop, 0), 255) END, l.fill_opacity) END AS fill_opacity,
       CASE WHEN l.doc_id IS NOT NULL THEN coalesce(CASE WHEN clip <> 0 THEN 1 WHEN clip = 0 THEN 0 END, l.clipping) END AS clipping,
       CASE WHEN l.doc_id IS NOT NULL THEN CASE WHEN vis THEN l.flags & ~2 WHEN NOT vis THEN l.flags | 2 ELSE l.flags END END AS flags
FROM w LEFT JOIN doc_layers l USING (doc_id, layer_idx)
WHERE op IS NOT NULL OR fop IS NOT NULL OR clip IS NOT NULL OR vis IS NOT NULL"""

SET_BLEND_MODES_SQL = _E + """,
k AS (SELECT (generate_subscripts(ks, 1) - 1) AS id, unnest(ks) AS key FROM
  (SELECT ['norm','diss','dark','mul ','idiv','lbrn','lite','scrn','div ','lddg','over','sLit','hLit','vLit',
           'lLit','pLit','hMix','diff','smud','hue ','sat ','colr','lum ','pass','dkCl','ltCl','fsub','fdiv'] AS ks)),
w AS (SELECT doc_id, layer_idx, arg_max(blend_id, (edit_seq, edit_id)) AS bid, arg_max(blend_key, (edit_seq, edit_id)) AS bkey
      FROM e WHERE action = 'set_blend_mode' AND (blend_id IS NOT NULL OR blend_key IS NOT NULL) GROUP BY ALL),
r AS (SELECT w.*, l.doc_id IS NOT NULL AS ex,
             CASE WHEN bid IS NOT NULL THEN coalesce((SELECT key FROM k WHERE k.id = bid), 'norm')
                  WHEN length(bkey) = 4 THEN bkey END AS nk
      FROM w LEFT JOIN doc_layers l USING (doc_id, layer_idx))
SELECT doc_id, layer_idx, ex AND nk IS NOT NULL AS ok, CASE WHEN ex THEN nk END AS blend_key,
       CASE WHEN ex AND nk IS NOT NULL THEN coalesce((SELECT id FROM k WHERE k.key = nk), CASE WHEN nk = 'lgCl' THEN 25 END, -1) END::INT AS mode_id
FROM r"""

UPDATE_MASKS_SQL = _E + """,
w AS (SELECT doc_id, layer_idx,
        arg_max(mask_disabled, (edit_seq, edit_id)) FILTER (WHERE mask_disabled IS NOT NULL) AS dis,
        arg_max(mask_density, (edit_seq, edit_id)) FILTER (WHERE mask_density IS NOT NULL) AS den,
        arg_max(mask_feather, (edit_seq, edit_id)) FILTER (WHERE mask_feather IS NOT NULL) AS fea,
        arg_max(mask_default_color, (edit_seq, edit_id)) FILTER (WHERE mask_default_color IS NOT NULL) AS def
      FROM e WHERE action = 'set_mask' GROUP BY ALL)
SELECT w.doc_id, w.layer_idx, coalesce(l.mask IS NOT NULL, false) AS ok,
       CASE WHEN l.mask IS NOT NULL THEN CASE WHEN dis THEN l.mask.flags | 2 WHEN NOT dis THEN l.mask.flags & ~2 ELSE l.mask.flags END END AS mask_flags,
       CASE WHEN l.mask IS NOT NULL THEN coalesce(CASE WHEN den IS NOT NULL THEN least(greatest(den, 0), 255) END, l.mask.user_density) END AS user_density,
       CASE WHEN l.mask IS NOT NULL THEN coalesce(fea, l.mask.user_feather) END AS user_feather,
       CASE WHEN l.mask IS NOT NULL THEN coalesce(CASE WHEN def IS NOT NULL THEN least(greatest(def, 0), 255) END, l.mask.default_color) END AS default_color
FROM w LEFT JOIN doc_layers l USING (doc_id, layer_idx)
WHERE dis IS NOT NULL OR den IS NOT NULL OR fea IS NOT NULL OR def IS NOT NULL"""

# first edit per document of one action, with range-move parameters (f, k, t)
_FIRST = """,
f AS (SELECT e.*, n.n, n.max_key FROM e LEFT JOIN n USING (doc_id)
      WHERE action = '{action}' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY edit_seq, edit_id) = 1)
"""

_MOVE_APPLY = """,
m AS (SELECT l.doc_id, l.layer_key, l.layer_idx AS i, a.f, a.k, CASE WHEN a.tb >= a.f + a.k THEN a.tb - a.k ELSE a.tb END AS t
      FROM doc_layers l JOIN a USING (doc_id))
SELECT doc_id, layer_key, i AS old_idx,
       (CASE WHEN i >= f AND i < f + k THEN t + i - f
             WHEN (CASE WHEN i >= f + k THEN i - k ELSE i END) >= t THEN (CASE WHEN i >= f + k THEN i - k ELSE i END) + k
             ELSE (CASE WHEN i >= f + k THEN i - k ELSE i END) END)::INT AS new_idx
FROM m"""

MOVE_LAYERS_SQL = _E + _FIRST.format(action="move") + """,
a AS (SELECT doc_id, layer_idx AS f, 1 AS k, CASE WHEN to_idx > layer_idx THEN to_idx + 1 ELSE to_idx END AS tb FROM f
      WHERE layer_idx BETWEEN 0 AND n - 1 AND to_idx BETWEEN 0 AND n - 1)""" + _MOVE_APPLY

MOVE_LAYER_RANGES_SQL = _E + _FIRST.format(action="move_range") + """,
a AS (SELECT doc_id, layer_idx AS f, "count" AS k, to_idx AS tb FROM f
      WHERE "count" >= 1 AND layer_idx >= 0 AND layer_idx + "count" <= n AND to_idx BETWEEN 0 AND n
        AND NOT (layer_idx < to_idx AND to_idx < layer_idx + "count"))""" + _MOVE_APPLY

DELETE_LAYERS_SQL = _E + """,
g AS (SELECT DISTINCT e.doc_id, e.layer_idx FROM e JOIN doc_layers l USING (doc_id, layer_idx) WHERE action = 'delete')
SELECT l.doc_id, l.layer_key, l.layer_idx AS old_idx,
       (row_number() OVER (PARTITION BY l.doc_id ORDER BY l.layer_idx) - 1)::INT AS new_idx
FROM doc_layers l WHERE l.doc_id IN (SELECT doc_id FROM g)
  AND NOT EXISTS (SELECT 1 FROM g WHERE g.doc_id = l.doc_id AND g.layer_idx = l.layer_idx)"""

DUPLICATE_LAYERS_SQL = _E + _FIRST.format(action="duplicate") + """,
a AS (SELECT f.doc_id, f.layer_idx AS src, f.max_key FROM f JOIN doc_layers l USING (doc_id, layer_idx))
SELECT l.doc_id, l.layer_key, (CASE WHEN l.layer_idx > a.src THEN l.layer_idx + 1 ELSE l.layer_idx END)::INT AS new_idx,
       l.layer_id, false AS is_copy FROM doc_layers l JOIN a USING (doc_id)
UNION ALL
SELECT doc_id, (max_key + 1)::INT, (src + 1)::INT, -1, true FROM a"""

COPY_LAYERS_SQL = _E + """,
f AS (SELECT e.*, coalesce(n.n, 0) AS n, coalesce(n.max_key, -1) AS max_key,
             row_number() OVER (PARTITION BY e.doc_id ORDER BY edit_seq, edit_id) = 1 AS first
      FROM e LEFT JOIN n USING (doc_id) WHERE action = 'copy_from'),
j AS (SELECT f.*, s.layer_key AS src_key, coalesce(nullif(s.name_unicode, ''), s.name_legacy) AS sname,
             s."right" - s."left" AS w, s.bottom - s.top AS h, dd.color_mode AS dm, dd.depth AS ddp, sd.color_mode AS sm, sd.depth AS sdp
      FROM f LEFT JOIN doc_layers s ON s.doc_id = f.src_doc_id AND s.layer_idx = f.src_layer_idx
      LEFT JOIN image_docs dd ON dd.doc_id = f.doc_id LEFT JOIN image_docs sd ON sd.doc_id = f.src_doc_id),
o AS (SELECT *, coalesce(first AND src_key IS NOT NULL AND dm = sm AND ddp = sdp AND to_idx <= n, false) AS ok FROM j)
SELECT edit_id, doc_id, ok, CASE WHEN ok THEN (CASE WHEN to_idx < 0 THEN n ELSE to_idx END) END::INT AS new_idx,
       CASE WHEN ok THEN max_key + 1 END::INT AS layer_key, CASE WHEN ok THEN sname END AS name,
       CASE WHEN ok THEN w END AS width, CASE WHEN ok THEN h END AS height FROM o"""

ADD_LAYERS_SQL = _E + """,
f AS (SELECT e.*, coalesce(n.n, 0) AS n, coalesce(n.max_key, -1) AS max_key,
             row_number() OVER (PARTITION BY e.doc_id ORDER BY edit_seq, edit_id) = 1 AS first
      FROM e LEFT JOIN n USING (doc_id) WHERE action = 'add_layer'),
o AS (SELECT f.*, coalesce(first AND f.width >= 1 AND f.height >= 1 AND octet_length(f.bgra) = 4 * f.width * f.height
                           AND d.color_mode = 3 AND d.depth = 8 AND (to_idx IS NULL OR to_idx <= n), false) AS ok
      FROM f LEFT JOIN image_docs d USING (doc_id))
SELECT edit_id, doc_id, ok, CASE WHEN ok THEN (CASE WHEN to_idx IS NULL OR to_idx < 0 THEN n ELSE to_idx END) END::INT AS new_idx,
       CASE WHEN ok THEN max_key + 1 END::INT AS layer_key, CASE WHEN ok THEN top END AS top,
       CASE WHEN ok THEN "left" END AS "left", CASE WHEN ok THEN top + height END AS bottom,
       CASE WHEN ok THEN "left" + width END AS "right" FROM o"""
