"""Reference SQL (DuckDB dialect) for the text jobs.  DuckDB string lengths
count code points, so UTF-16 lengths add one per character above U+FFFF."""

_T = """
WITH t AS (SELECT x.*, l.layer_idx FROM layer_texts x JOIN doc_layers l USING (doc_id, layer_key) WHERE l.layer_type = 5)
"""

EXTRACT_TEXT_SQL = _T + "SELECT doc_id, layer_idx, text, orientation, paragraphs[1].justification AS justification FROM t"

FONT_INVENTORY_SQL = _T + """
SELECT doc_id, layer_idx, (generate_subscripts(fonts, 1) - 1)::INT AS font_pos, unnest(fonts) AS font FROM t"""

TEXT_GEOMETRY_SQL = _T + """,
g AS (SELECT doc_id, layer_idx,
             CASE WHEN len(transform) >= 6 THEN transform[1] END AS xx, CASE WHEN len(transform) >= 6 THEN transform[2] END AS xy,
             CASE WHEN len(transform) >= 6 THEN transform[3] END AS yx, CASE WHEN len(transform) >= 6 THEN transform[4] END AS yy,
             CASE WHEN len(transform) >= 6 THEN transform[5] END AS tx, CASE WHEN len(transform) >= 6 THEN transform[6] END AS ty,
             bounds."left" AS box_left, bounds.top AS box_top, bounds."right" AS box_right, bounds.bottom AS box_bottom FROM t)
SELECT *, box_left + tx AS doc_left, box_top + ty AS doc_top, box_right + tx AS doc_right, box_bottom + ty AS doc_bottom FROM g"""

TEXT_PARAGRAPHS_SQL = _T + """,
e AS (SELECT doc_id, layer_idx, unnest(paragraphs) AS p, generate_subscripts(paragraphs, 1) - 1 AS para_pos FROM t)
SELECT doc_id, layer_idx, para_pos::INT AS para_pos,
       coalesce(sum(p.length) OVER (PARTITION BY doc_id, layer_idx ORDER BY para_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT AS "offset",
       p.length AS length, p.justification AS justification FROM e"""

_U16 = "(length({s}) + length(regexp_replace({s}, '[\\x{{0000}}-\\x{{FFFF}}]', '', 'g')))"

TEXT_LENGTH_MISMATCH_SQL = _T + """,
u AS (SELECT doc_id, layer_idx, """ + _U16.format(s="text") + """::INT AS text_units,
             coalesce(list_sum([r.length FOR r IN runs]), 0)::BIGINT AS run_units,
             coalesce(list_sum([p.length FOR p IN paragraphs]), 0)::BIGINT AS para_units FROM t)
SELECT * FROM u WHERE run_units <> text_units OR para_units <> text_units"""

FONT_USAGE_SQL = _T + """,
f AS (SELECT DISTINCT doc_id, layer_idx, unnest(fonts) AS font FROM t),
a AS (SELECT font, count(*) AS text_layers, count(DISTINCT doc_id) AS documents FROM f WHERE font IS NOT NULL GROUP BY font),
r AS (SELECT font, count(*) AS runs FROM (SELECT unnest(runs).font AS font FROM t) WHERE font IS NOT NULL GROUP BY font)
SELECT font, coalesce(text_layers, 0) AS text_layers, coalesce(documents, 0) AS documents, coalesce(runs, 0) AS runs
FROM a FULL JOIN r USING (font)"""

_TE = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM layer_edits),
tl AS (SELECT l.doc_id, l.layer_idx, l.layer_key, l.top, l."left", l.bottom, l."right", l.mask, x.runs, x.paragraphs, x.transform
       FROM doc_layers l JOIN layer_texts x USING (doc_id, layer_key) WHERE l.layer_type = 5)
"""

REPLACE_TEXT_SQL = _TE + """,
w AS (SELECT doc_id, layer_idx, max(edit_seq) AS edit_seq, arg_max(text, (edit_seq, edit_id)) AS t
      FROM e WHERE action = 'set_text' AND text IS NOT NULL GROUP BY ALL),
b AS (SELECT w.*, tl.layer_key IS NOT NULL AS ok, CASE WHEN ends_with(t, chr(13)) THEN t ELSE t || chr(13) END AS body, tl.runs
      FROM w LEFT JOIN tl USING (doc_id, layer_idx))
SELECT doc_id, layer_idx, edit_seq, ok, CASE WHEN ok THEN body END AS text, CASE WHEN ok THEN 1 END AS run_count,
       CASE WHEN ok THEN """ + _U16.format(s="body") + """ END::INT AS run_length, CASE WHEN ok THEN runs[1].font END AS font FROM b"""

TRANSLATE_TEXT_SQL = _TE + """,
w AS (SELECT doc_id, layer_idx, max(edit_seq) AS edit_seq, coalesce(arg_max(dx, (edit_seq, edit_id)), 0) AS dx,
             coalesce(arg_max(dy, (edit_seq, edit_id)), 0) AS dy FROM e WHERE action = 'move_text' GROUP BY ALL),
b AS (SELECT w.*, tl.*, tl.layer_key IS NOT NULL AS ok,
             (sign(dx) * floor(abs(dx) + 0.5))::INT AS rx, (sign(dy) * floor(abs(dy) + 0.5))::INT AS ry
      FROM w LEFT JOIN tl USING (doc_id, layer_idx))
SELECT doc_id, layer_idx, edit_seq, ok, CASE WHEN ok THEN transform[5] + dx END AS tx, CASE WHEN ok THEN transform[6] + dy END AS ty,
       CASE WHEN ok THEN top + ry END AS top, CASE WHEN ok THEN "left" + rx END AS "left",
       CASE WHEN ok THEN bottom + ry END AS bottom, CASE WHEN ok THEN "right" + rx END AS "right",
       CASE WHEN ok THEN mask.top + ry END AS mask_top, CASE WHEN ok THEN mask."left" + rx END AS mask_left,
       CASE WHEN ok THEN mask.bottom + ry END AS mask_bottom, CASE WHEN ok THEN mask."right" + rx END AS mask_right FROM b"""

JUSTIFY_PARAGRAPHS_SQL = _TE + """,
j AS (SELECT e.doc_id, e.layer_idx, e.edit_seq, e.edit_id, coalesce(e.para_index, -1) AS pi, e.justification,
             tl.layer_key IS NOT NULL AS is_text, tl.paragraphs,
             coalesce(tl.layer_key IS NOT NULL AND coalesce(e.para_index, -1) < len(tl.paragraphs), false) AS acc
      FROM e LEFT JOIN tl USING (doc_id, layer_idx) WHERE e.action = 'set_justification'),
lay AS (SELECT doc_id, layer_idx, bool_or(is_text) AS is_text, any_value(paragraphs) AS paragraphs,
               count(*) FILTER (WHERE NOT acc) AS rejected FROM j GROUP BY ALL),
p AS (SELECT doc_id, layer_idx, unnest(paragraphs).justification AS old, generate_subscripts(paragraphs, 1) - 1 AS i
      FROM lay WHERE is_text),
f AS (SELECT p.doc_id, p.layer_idx, p.i,
             coalesce((SELECT arg_max(j.justification, (j.edit_seq, j.edit_id)) FROM j
                       WHERE j.doc_id = p.doc_id AND j.layer_idx = p.layer_idx AND j.acc AND (j.pi = p.i OR j.pi < 0)
                       HAVING count(*) > 0), p.old) AS v
      FROM p),
arr AS (SELECT doc_id, layer_idx, list(v ORDER BY i) AS js FROM f GROUP BY ALL)
SELECT lay.doc_id, lay.layer_idx,
       CASE WHEN lay.is_text THEN coalesce(arr.js, []::INT[]) END AS justifications, lay.rejected
FROM lay LEFT JOIN arr USING (doc_id, layer_idx)"""

TRANSLATION_UNITS_SQL = """
WITH p AS (SELECT doc_id, layer_idx, unnest(string_split(text, chr(13))) AS paragraph
           FROM layer_texts JOIN doc_layers USING (doc_id, layer_key) WHERE layer_type = 5)
SELECT paragraph, count(*) AS uses, count(DISTINCT (doc_id, layer_idx)) AS n_layers, count(DISTINCT doc_id) AS n_docs,
       min(doc_id) AS first_doc_id, arg_min(layer_idx, (doc_id, layer_idx)) AS first_layer_idx
FROM p WHERE regexp_matches(paragraph, '[^\\s\\x0B\\x{85}\\p{Z}]') GROUP BY paragraph"""
