"""Reference SQL (DuckDB dialect) for the final state of streaming jobs."""

LATEST_PROPERTY_EDITS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM layer_edits),
v AS (SELECT doc_id, layer_idx, edit_seq, received_at, edit_id,
             CASE action WHEN 'rename' THEN 'name' WHEN 'set_opacity' THEN 'opacity' WHEN 'set_fill_opacity' THEN 'fill_opacity'
                         WHEN 'set_clipping' THEN 'clipping' WHEN 'set_visible' THEN 'visible' WHEN 'set_blend_mode' THEN 'blend' END AS field,
             CASE action WHEN 'rename' THEN name WHEN 'set_opacity' THEN opacity::VARCHAR WHEN 'set_fill_opacity' THEN opacity::VARCHAR
                         WHEN 'set_clipping' THEN clipping::VARCHAR WHEN 'set_visible' THEN CASE WHEN visible THEN 'true' WHEN NOT visible THEN 'false' END
                         WHEN 'set_blend_mode' THEN coalesce(blend_id::VARCHAR, blend_key) END AS value
      FROM e)
SELECT doc_id, layer_idx, field, arg_max(edit_seq, (edit_seq, received_at, edit_id)) AS edit_seq,
       arg_max(value, (edit_seq, received_at, edit_id)) AS value
FROM v WHERE field IS NOT NULL AND value IS NOT NULL GROUP BY doc_id, layer_idx, field"""
