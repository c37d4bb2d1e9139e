"""Reference SQL (DuckDB dialect) for the metadata jobs, over views named
like the corpus tables."""

DOCUMENT_TABLE_SQL = """
SELECT d.doc_id, d.width, d.height, d.channels, d.depth, d.color_mode,
       coalesce(c.n, 0) AS layer_count, coalesce(d.hresolution, 72.0) AS hresolution,
       coalesce(d.vresolution, 72.0) AS vresolution, d.merged_alpha
FROM image_docs d LEFT JOIN (SELECT doc_id, count(*) AS n FROM doc_layers GROUP BY doc_id) c USING (doc_id)"""

LAYER_TABLE_SQL = """
SELECT doc_id, layer_idx, layer_type, coalesce(nullif(name_unicode, ''), name_legacy) AS name,
       top, "left", bottom, "right", "right" - "left" AS width, bottom - top AS height,
       opacity, fill_opacity, clipping, layer_id,
       (flags & 1) <> 0 AS transparency_protected, (flags & 2) = 0 AS visible,
       (flags & 4) <> 0 AS obsolete, (flags & 16) <> 0 AS pixel_data_irrelevant,
       list_contains(channel_ids, -2) AS has_mask
FROM doc_layers"""

MASK_TABLE_SQL = """
SELECT doc_id, layer_idx, mask.top, mask."left", mask.bottom, mask."right", mask.default_color,
       (mask.flags & 1) <> 0 AS relative, (mask.flags & 2) <> 0 AS disabled, (mask.flags & 4) <> 0 AS inverted,
       (mask.flags & 8) <> 0 AS from_render, (mask.flags & 16) <> 0 AS has_parameters,
       CASE WHEN mask.user_density >= 0 THEN mask.user_density END AS user_density,
       CASE WHEN mask.user_feather >= 0 THEN mask.user_feather END AS user_feather,
       CASE WHEN mask.vector_density >= 0 THEN mask.vector_density END AS vector_density,
       CASE WHEN mask.vector_feather >= 0 THEN mask.vector_feather END AS vector_feather,
       mask.real.flags AS real_flags, mask.real.background AS real_background, mask.real.top AS real_top,
       mask.real."left" AS real_left, mask.real.bottom AS real_bottom, mask.real."right" AS real_right
FROM doc_layers WHERE mask IS NOT NULL"""

BLENDING_RANGES_SQL = """
SELECT doc_id, layer_idx, 0 AS channel_pos, blending.gray.source AS source, blending.gray.dest AS dest
FROM doc_layers WHERE blending IS NOT NULL
UNION ALL
SELECT doc_id, layer_idx, (generate_subscripts(blending.channels, 1))::INT AS channel_pos,
       unnest(blending.channels).source AS source, unnest(blending.channels).dest AS dest
FROM doc_layers WHERE blending IS NOT NULL"""

SLICE_TABLE_SQL = """
SELECT doc_id, (i - 1)::INT AS item_pos, it.id, it.group_id, it.origin, it."type", it.top, it."left", it.bottom, it."right",
       it.color.a::BIGINT * 16777216 + it.color.r::BIGINT * 65536 + it.color.g::BIGINT * 256 + it.color.b AS color_argb,
       it.cell_text_is_html, it.horizontal_alignment, it.vertical_alignment, it.associated_layer_id,
       it.name, it.url, it."target", it.message, it.alt_tag, it.cell_text,
       slices.name AS group_name, slices.top AS group_top, slices."left" AS group_left,
       slices.bottom AS group_bottom, slices."right" AS group_right
FROM (SELECT doc_id, slices, unnest(slices.items) AS it, generate_subscripts(slices.items, 1) AS i
      FROM image_docs WHERE slices IS NOT NULL)"""

GUIDE_TABLE_SQL = """
WITH g AS (SELECT doc_id, guides.horz_grid, guides.vert_grid, unnest(guides.items) AS it,
                  generate_subscripts(guides.items, 1) AS i FROM image_docs WHERE guides IS NOT NULL)
SELECT doc_id, CASE WHEN it.direction = 0 THEN 'vertical' ELSE 'horizontal' END AS axis,
       (row_number() OVER (PARTITION BY doc_id, CASE WHEN it.direction = 0 THEN 0 ELSE 1 END ORDER BY i) - 1)::INT AS pos,
       it."location" AS "location", horz_grid, vert_grid FROM g"""

PALETTE_TABLE_SQL = """
WITH p AS (SELECT doc_id, palette.valid_count, palette.transparency_index, unnest(palette.colors) AS c,
                  generate_subscripts(palette.colors, 1) - 1 AS entry FROM image_docs WHERE palette IS NOT NULL)
SELECT doc_id, entry::INT AS entry,
       (CASE WHEN entry = transparency_index THEN 0 ELSE 255 END)::BIGINT * 16777216
         + c.r::BIGINT * 65536 + c.g::BIGINT * 256 + c.b AS argb,
       entry < valid_count AS valid, valid_count, transparency_index FROM p"""

GLOBAL_MASK_TABLE_SQL = """
SELECT doc_id, global_mask.overlay_color_space, global_mask.color[1] AS color1, global_mask.color[2] AS color2,
       global_mask.color[3] AS color3, global_mask.color[4] AS color4, global_mask.opacity, global_mask.kind
FROM image_docs WHERE global_mask IS NOT NULL"""

LAYER_BLEND_MODES_SQL = """
WITH k AS (SELECT (generate_subscripts(ks, 1) - 1) AS id, unnest(ks) AS key FROM
  (SELECT ['norm','diss','dark','mul ','idiv','lbrn','lite','scrn','div ','lddg','over','sLit','hLit','vLit',
           'lLit','pLit','hMix','diff','smud','hue ','sat ','colr','lum ','pass','dkCl','ltCl','fsub','fdiv'] AS ks)
  UNION ALL SELECT 25, 'lgCl'),
n AS (SELECT (generate_subscripts(ns, 1) - 1) AS id, unnest(ns) AS name FROM
  (SELECT ['normal','dissolve','darken','multiply','color_burn','linear_burn','lighten','screen','color_dodge',
           'linear_dodge','overlay','soft_light','hard_light','vivid_light','linear_light','pin_light','hard_mix',
           'difference','exclusion','hue','saturation','color','luminosity','pass_through','darker_color',
           'lighter_color','subtract','divide'] AS ns)),
m AS (SELECT l.doc_id, l.layer_idx, l.blend_key, coalesce(k.id, -1)::INT AS mode_id FROM doc_layers l
      LEFT JOIN k ON k.key = l.blend_key)
SELECT m.*, n.name AS mode_name,
       (CASE WHEN mode_id IN (0,2,3,4,5,6,7,8,9,10,11,12,17,18) THEN mode_id ELSE 0 END)::INT AS fallback_id,
       (CASE WHEN mode_id IN (0,2,3,4,5,6,7,8,9,10,11,12,17,18) THEN mode_id ELSE 0 END) <> mode_id AS differs
FROM m LEFT JOIN n ON n.id = m.mode_id"""

BLOCK_KEY_INVENTORY_SQL = """
SELECT l.doc_id, l.layer_idx, coalesce(b.keys, []::VARCHAR[]) AS keys FROM doc_layers l
LEFT JOIN (SELECT doc_id, layer_key, list(block_key ORDER BY block_seq) AS keys FROM layer_blocks GROUP BY ALL) b
USING (doc_id, layer_key)"""

RESOURCE_INVENTORY_SQL = """
SELECT d.doc_id, coalesce(r.ids, []::INT[]) AS resource_ids FROM image_docs d
LEFT JOIN (SELECT doc_id, list(resource_id ORDER BY resource_seq) AS ids FROM doc_resources GROUP BY ALL) r
USING (doc_id)"""

EXTRACT_RESOURCES_SQL = """
SELECT doc_id, resource_id, arg_min(data, resource_seq) AS data, octet_length(arg_min(data, resource_seq))::INT AS length
FROM doc_resources WHERE resource_id IN (1039, 1058) GROUP BY doc_id, resource_id"""

EXTRACT_BLOCKS_SQL = """
SELECT b.doc_id, l.layer_idx, b.block_key, min(b.block_seq) AS block_seq, arg_min(b.data, b.block_seq) AS data
FROM layer_blocks b JOIN doc_layers l USING (doc_id, layer_key)
WHERE b.block_key IN ('lfx2', 'TySh') AND octet_length(b.data) > 0 GROUP BY b.doc_id, l.layer_idx, b.block_key"""

EXTRACT_THUMBNAILS_SQL = """
WITH c AS (SELECT doc_id, arg_min(resource_id, (CASE WHEN resource_id = 1036 THEN 0 ELSE 1 END, resource_seq)) AS resource_id,
                  arg_min(data, (CASE WHEN resource_id = 1036 THEN 0 ELSE 1 END, resource_seq)) AS data
           FROM doc_resources WHERE resource_id IN (1036, 1033) GROUP BY doc_id),
h AS (SELECT doc_id, resource_id, hex(data) AS hx FROM c WHERE octet_length(data) >= 28)
SELECT doc_id, resource_id,
       CASE WHEN ('0x' || substr(hx, 1, 8))::BIGINT = 1 THEN 'jpeg' ELSE 'raw' END AS format,
       ('0x' || substr(hx, 9, 8))::BIGINT AS width, ('0x' || substr(hx, 17, 8))::BIGINT AS height,
       ('0x' || substr(hx, 49, 4))::INT AS depth, unhex(substr(hx, 57)) AS payload
FROM h"""

LAYER_COLOR_LABELS_SQL = """
WITH b AS (SELECT b.doc_id, l.layer_idx, arg_min(b.data, b.block_seq) AS data
           FROM layer_blocks b JOIN doc_layers l USING (doc_id, layer_key)
           WHERE b.block_key = 'lclr' AND octet_length(b.data) >= 2 GROUP BY ALL),
v AS (SELECT doc_id, layer_idx, ('0x' || substr(hex(data), 1, 4))::INT AS label FROM b)
SELECT doc_id, layer_idx, label,
       coalesce(['none','red','orange','yellow','green','blue','violet','gray','seafoam','indigo','magenta',
                 'fuschia'][label + 1], 'unknown') AS label_name FROM v"""

COMP_LAYER_STATES_SQL = """
WITH st AS (SELECT doc_id, layer_idx, unnest(comp_states) AS s FROM doc_layers)
SELECT c.doc_id, c.comp_seq, c.comp_id, c.name, c.comment, c.record_visibility, c.record_position,
       c.record_appearance, coalesce(c.comp_id = d.last_applied_comp_id, false) AS last_applied,
       st.layer_idx, st.s.offset_x AS offset_x, st.s.offset_y AS offset_y, st.s.enable AS enable
FROM layer_comps c LEFT JOIN image_docs d USING (doc_id)
LEFT JOIN st ON st.doc_id = c.doc_id AND st.s.comp_id = c.comp_id"""
