"""Corpus consistency checks run before export or write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import NORMAL, display_name, height, width
from strata.sources.corpus import BLOCKS, DOCS, LAYERS, PLANES, TEXTS, read_table


def off_canvas_layers(docs: DataFrame, layers: DataFrame) -> DataFrame:
    """Non-empty normal layers whose rectangle leaves the canvas, with the
    share of their area that is visible on it (0 when fully outside)."""
    l = layers.filter((F.col("layer_type") == NORMAL) & (width() > 0) & (height() > 0)).select(
        "doc_id", "layer_idx", display_name().alias("name"), "top", "left", "bottom", "right")
    j = l.join(docs.select("doc_id", F.col("width").alias("cw"), F.col("height").alias("ch")), "doc_id")
    vis_w = F.greatest(F.least("right", "cw") - F.greatest("left", F.lit(0)), F.lit(0))
    vis_h = F.greatest(F.least("bottom", "ch") - F.greatest("top", F.lit(0)), F.lit(0))
    area = (F.col("right") - F.col("left")).cast("long") * (F.col("bottom") - F.col("top"))
    out = j.filter((F.col("left") < 0) | (F.col("top") < 0) | (F.col("right") > F.col("cw"))
                   | (F.col("bottom") > F.col("ch")))
    return out.select("doc_id", "layer_idx", "name", "top", "left", "bottom", "right",
                      (vis_w.cast("long") * vis_h / area).alias("visible_share"))


def orphan_rows(layers: DataFrame, planes: DataFrame, texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Child-table rows whose (doc_id, layer_key) names no layer; the merged
    image (layer_key -1) is not a layer row and is not reported."""
    keys = layers.select("doc_id", "layer_key")
    parts = []
    for name, df in (("layer_planes", planes.filter(F.col("layer_key") >= 0)), ("layer_texts", texts),
                     ("layer_blocks", blocks)):
        parts.append(df.select("doc_id", "layer_key").join(keys, ["doc_id", "layer_key"], "left_anti")
                     .groupBy("doc_id", "layer_key").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("table", F.lit(name)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table", "doc_id", "layer_key", "rows")


def off_canvas_layers_job(spark: SparkSession, root: str) -> DataFrame:
    return off_canvas_layers(read_table(spark, root, DOCS), read_table(spark, root, LAYERS))


def orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_rows(read_table(spark, root, LAYERS), read_table(spark, root, PLANES),
                       read_table(spark, root, TEXTS), read_table(spark, root, BLOCKS))


OFF_CANVAS_LAYERS_SQL = """
SELECT l.doc_id, l.layer_idx, coalesce(nullif(l.name_unicode, ''), l.name_legacy) AS name, l.top, l."left", l.bottom, l."right",
       greatest(least(l."right", d.width) - greatest(l."left", 0), 0)::BIGINT * greatest(least(l.bottom, d.height) - greatest(l.top, 0), 0)
         / ((l."right" - l."left")::BIGINT * (l.bottom - l.top)) AS visible_share
FROM doc_layers l JOIN image_docs d USING (doc_id)
WHERE l.layer_type = 0 AND l."right" > l."left" AND l.bottom > l.top
  AND (l."left" < 0 OR l.top < 0 OR l."right" > d.width OR l.bottom > d.height)"""

ORPHAN_ROWS_SQL = """
SELECT 'layer_planes' AS "table", doc_id, layer_key, count(*) AS rows FROM layer_planes p
WHERE layer_key >= 0 AND NOT EXISTS (SELECT 1 FROM doc_layers l WHERE l.doc_id = p.doc_id AND l.layer_key = p.layer_key) GROUP BY ALL
UNION ALL
SELECT 'layer_texts', doc_id, layer_key, count(*) FROM layer_texts t
WHERE NOT EXISTS (SELECT 1 FROM doc_layers l WHERE l.doc_id = t.doc_id AND l.layer_key = t.layer_key) GROUP BY ALL
UNION ALL
SELECT 'layer_blocks', doc_id, layer_key, count(*) FROM layer_blocks b
WHERE NOT EXISTS (SELECT 1 FROM doc_layers l WHERE l.doc_id = b.doc_id AND l.layer_key = b.layer_key) GROUP BY ALL"""
