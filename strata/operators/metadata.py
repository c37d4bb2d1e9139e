"""Header, layer, mask, slice, guide, palette, blend, block and resource
tables: flat projections of the nested corpus columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import blend
from strata.functions.columns import be_uint, bit_set, display_name, height, width
from strata.sources.corpus import BLOCKS, DOCS, LAYERS, RESOURCES, read_table

ICC_PROFILE, EXIF, XMP = 1039, 1058, 1060
THUMBNAIL, THUMBNAIL_OLD = 1036, 1033

# Colour label names for label values 0 to 11, in order (spelled as stored).
LABEL_NAMES = ["none", "red", "orange", "yellow", "green", "blue", "violet", "gray", "seafoam",
               "indigo", "magenta", "fuschia"]


def document_table(docs: DataFrame, layers: DataFrame) -> DataFrame:
    counts = layers.groupBy("doc_id").agg(F.count(F.lit(1)).alias("layer_count"))
    return docs.join(counts, "doc_id", "left").select(
        "doc_id", "width", "height", "channels", "depth", "color_mode",
        F.coalesce("layer_count", F.lit(0)).alias("layer_count"),
        F.coalesce("hresolution", F.lit(72.0)).alias("hresolution"),
        F.coalesce("vresolution", F.lit(72.0)).alias("vresolution"),
        "merged_alpha")


def layer_table(layers: DataFrame) -> DataFrame:
    return layers.select(
        "doc_id", "layer_idx", "layer_type", display_name().alias("name"),
        "top", "left", "bottom", "right", width().alias("width"), height().alias("height"),
        "opacity", "fill_opacity", "clipping", "layer_id",
        bit_set("flags", 0).alias("transparency_protected"),
        (~bit_set("flags", 1)).alias("visible"),
        bit_set("flags", 2).alias("obsolete"),
        bit_set("flags", 4).alias("pixel_data_irrelevant"),
        F.array_contains("channel_ids", -2).alias("has_mask"))


def _non_negative(c: str):
    return F.when(F.col(c) >= 0, F.col(c))


def mask_table(layers: DataFrame) -> DataFrame:
    m = layers.filter(F.col("mask").isNotNull()).select("doc_id", "layer_idx", "mask.*")
    return m.select(
        "doc_id", "layer_idx", "top", "left", "bottom", "right", "default_color",
        bit_set("flags", 0).alias("relative"), bit_set("flags", 1).alias("disabled"),
        bit_set("flags", 2).alias("inverted"), bit_set("flags", 3).alias("from_render"),
        bit_set("flags", 4).alias("has_parameters"),
        _non_negative("user_density").alias("user_density"),
        _non_negative("user_feather").alias("user_feather"),
        _non_negative("vector_density").alias("vector_density"),
        _non_negative("vector_feather").alias("vector_feather"),
        F.col("real.flags").alias("real_flags"), F.col("real.background").alias("real_background"),
        F.col("real.top").alias("real_top"), F.col("real.left").alias("real_left"),
        F.col("real.bottom").alias("real_bottom"), F.col("real.right").alias("real_right"))


def blending_ranges(layers: DataFrame) -> DataFrame:
    b = layers.filter(F.col("blending").isNotNull()).select(
        "doc_id", "layer_idx",
        F.posexplode(F.concat(F.array("blending.gray"),
                              F.coalesce("blending.channels",
                                         F.array().cast("array<struct<source:bigint,dest:bigint>>"))))
         .alias("channel_pos", "r"))
    return b.select("doc_id", "layer_idx", F.col("channel_pos").cast("int").alias("channel_pos"),
                    "r.source", "r.dest")


def slice_table(docs: DataFrame) -> DataFrame:
    s = docs.filter(F.col("slices").isNotNull()).select(
        "doc_id", F.col("slices.name").alias("group_name"),
        F.col("slices.top").alias("group_top"), F.col("slices.left").alias("group_left"),
        F.col("slices.bottom").alias("group_bottom"), F.col("slices.right").alias("group_right"),
        F.posexplode("slices.items").alias("item_pos", "it"))
    c = F.col("it.color")
    argb = (F.shiftleft(c["a"].cast("long"), 24) + F.shiftleft(c["r"].cast("long"), 16)
            + F.shiftleft(c["g"].cast("long"), 8) + c["b"].cast("long"))
    fields = ["id", "group_id", "origin", "type", "top", "left", "bottom", "right"]
    tail = ["cell_text_is_html", "horizontal_alignment", "vertical_alignment", "associated_layer_id",
            "name", "url", "target", "message", "alt_tag", "cell_text"]
    return s.select(
        "doc_id", F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(f"it.{f}").alias(f) for f in fields], argb.alias("color_argb"),
        *[F.col(f"it.{f}").alias(f) for f in tail],
        "group_name", "group_top", "group_left", "group_bottom", "group_right")


def guide_table(docs: DataFrame) -> DataFrame:
    g = docs.filter(F.col("guides").isNotNull()).select("doc_id", "guides.*")
    vertical = g.select("doc_id", "horz_grid", "vert_grid", F.lit("vertical").alias("axis"),
                        F.posexplode(F.filter("items", lambda x: x["direction"] == 0)).alias("pos", "it"))
    horizontal = g.select("doc_id", "horz_grid", "vert_grid", F.lit("horizontal").alias("axis"),
                          F.posexplode(F.filter("items", lambda x: F.coalesce(x["direction"] != 0, F.lit(True))))
                          .alias("pos", "it"))
    return vertical.unionByName(horizontal).select(
        "doc_id", "axis", F.col("pos").cast("int").alias("pos"), F.col("it.location").alias("location"),
        "horz_grid", "vert_grid")


def palette_table(docs: DataFrame) -> DataFrame:
    p = docs.filter(F.col("palette").isNotNull()).select(
        "doc_id", "palette.valid_count", "palette.transparency_index",
        F.posexplode("palette.colors").alias("entry", "c"))
    alpha = F.when(F.col("entry") == F.col("transparency_index"), 0).otherwise(255).cast("long")
    argb = (F.shiftleft(alpha, 24) + F.shiftleft(F.col("c.r").cast("long"), 16)
            + F.shiftleft(F.col("c.g").cast("long"), 8) + F.col("c.b").cast("long"))
    return p.select("doc_id", F.col("entry").cast("int").alias("entry"), argb.alias("argb"),
                    (F.col("entry") < F.col("valid_count")).alias("valid"),
                    "valid_count", "transparency_index")


def global_mask_table(docs: DataFrame) -> DataFrame:
    g = docs.filter(F.col("global_mask").isNotNull()).select("doc_id", "global_mask.*")
    return g.select("doc_id", "overlay_color_space",
                    *[F.get("color", i).alias(f"color{i + 1}") for i in range(4)],
                    "opacity", "kind")


def layer_blend_modes(layers: DataFrame) -> DataFrame:
    b = layers.select("doc_id", "layer_idx", "blend_key",
                      blend.mode_id(F.col("blend_key")).alias("mode_id"))
    fb = blend.fallback_id(F.col("mode_id"))
    return b.select("doc_id", "layer_idx", "blend_key", "mode_id",
                    blend.mode_name(F.col("mode_id")).alias("mode_name"),
                    fb.alias("fallback_id"), (fb != F.col("mode_id")).alias("differs"))


def block_key_inventory(blocks: DataFrame, layers: DataFrame) -> DataFrame:
    keys = blocks.groupBy("doc_id", "layer_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block_seq", "block_key"))),
                    lambda s: s["block_key"]).alias("keys"))
    return layers.select("doc_id", "layer_key", "layer_idx").join(keys, ["doc_id", "layer_key"], "left") \
        .select("doc_id", "layer_idx", F.coalesce("keys", F.array().cast("array<string>")).alias("keys"))


def resource_inventory(resources: DataFrame, docs: DataFrame) -> DataFrame:
    ids = resources.groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("resource_seq", "resource_id"))),
                    lambda s: s["resource_id"]).alias("resource_ids"))
    return docs.select("doc_id").join(ids, "doc_id", "left").select(
        "doc_id", F.coalesce("resource_ids", F.array().cast("array<int>")).alias("resource_ids"))


def first_resources(resources: DataFrame, ids: list[int]) -> DataFrame:
    """doc_id, resource_id, resource_seq, data of the first resource (lowest
    seq) of each listed id per document."""
    firsts = (resources.filter(F.col("resource_id").isin(*ids))
              .groupBy("doc_id", "resource_id").agg(F.min("resource_seq").alias("resource_seq")))
    return resources.join(firsts, ["doc_id", "resource_id", "resource_seq"]).select(
        "doc_id", "resource_id", "resource_seq", "data")


def extract_resources(resources: DataFrame, ids: tuple[int, ...] = (ICC_PROFILE, EXIF)) -> DataFrame:
    return first_resources(resources, list(ids)).select(
        "doc_id", "resource_id", "data", F.octet_length("data").alias("length"))


def extract_xmp(resources: DataFrame) -> DataFrame:
    return first_resources(resources, [XMP]).select(
        "doc_id", F.make_valid_utf8(F.col("data").cast("string")).alias("xmp"))


def extract_thumbnails(resources: DataFrame) -> DataFrame:
    cand = resources.filter(F.col("resource_id").isin(THUMBNAIL, THUMBNAIL_OLD)).select(
        "doc_id", "resource_id", "resource_seq",
        F.when(F.col("resource_id") == THUMBNAIL, 0).otherwise(1).alias("_prio"))
    chosen = cand.groupBy("doc_id").agg(F.min(F.struct("_prio", "resource_seq", "resource_id")).alias("c")) \
        .select("doc_id", "c.resource_id", "c.resource_seq")
    t = resources.join(chosen, ["doc_id", "resource_id", "resource_seq"]) \
        .filter(F.octet_length("data") >= 28)
    return t.select(
        "doc_id", "resource_id",
        F.when(be_uint(F.col("data"), 0, 4) == 1, "jpeg").otherwise("raw").alias("format"),
        be_uint(F.col("data"), 4, 4).alias("width"), be_uint(F.col("data"), 8, 4).alias("height"),
        be_uint(F.col("data"), 24, 2).cast("int").alias("depth"),
        F.expr("substring(data, 29)").alias("payload"))


def first_blocks(blocks: DataFrame, layers: DataFrame, keys: list[str], min_bytes: int = 1) -> DataFrame:
    """doc_id, layer_key, layer_idx, block_key, block_seq, data: per layer and
    key the lowest-seq block with at least ``min_bytes`` bytes."""
    keys = [k for k in keys if len(k) == 4]
    cand = blocks.filter(F.col("block_key").isin(*keys) & (F.octet_length("data") >= min_bytes))
    firsts = cand.groupBy("doc_id", "layer_key", "block_key").agg(F.min("block_seq").alias("block_seq"))
    return (cand.join(firsts, ["doc_id", "layer_key", "block_key", "block_seq"])
            .join(layers.select("doc_id", "layer_key", "layer_idx"), ["doc_id", "layer_key"])
            .select("doc_id", "layer_key", "layer_idx", "block_key", "block_seq", "data"))


def extract_blocks(blocks: DataFrame, layers: DataFrame, keys: tuple[str, ...] = ("lfx2", "TySh")) -> DataFrame:
    return first_blocks(blocks, layers, list(keys)).select(
        "doc_id", "layer_idx", "block_key", "block_seq", "data")


def layer_color_labels(blocks: DataFrame, layers: DataFrame) -> DataFrame:
    b = first_blocks(blocks, layers, ["lclr"], min_bytes=2)
    label = be_uint(F.col("data"), 0, 2).cast("int")
    names = F.array(*[F.lit(n) for n in LABEL_NAMES])
    return b.select("doc_id", "layer_idx", label.alias("label"),
                    F.coalesce(F.get(names, label), F.lit("unknown")).alias("label_name"))


# Jobs over a corpus folder ---------------------------------------------------

def document_table_job(spark: SparkSession, root: str) -> DataFrame:
    return document_table(read_table(spark, root, DOCS), read_table(spark, root, LAYERS))


def layer_table_job(spark: SparkSession, root: str) -> DataFrame:
    return layer_table(read_table(spark, root, LAYERS))


def mask_table_job(spark: SparkSession, root: str) -> DataFrame:
    return mask_table(read_table(spark, root, LAYERS))


def blending_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return blending_ranges(read_table(spark, root, LAYERS))


def slice_table_job(spark: SparkSession, root: str) -> DataFrame:
    return slice_table(read_table(spark, root, DOCS))


def guide_table_job(spark: SparkSession, root: str) -> DataFrame:
    return guide_table(read_table(spark, root, DOCS))


def palette_table_job(spark: SparkSession, root: str) -> DataFrame:
    return palette_table(read_table(spark, root, DOCS))


def global_mask_table_job(spark: SparkSession, root: str) -> DataFrame:
    return global_mask_table(read_table(spark, root, DOCS))


def layer_blend_modes_job(spark: SparkSession, root: str) -> DataFrame:
    return layer_blend_modes(read_table(spark, root, LAYERS))


def block_key_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return block_key_inventory(read_table(spark, root, BLOCKS), read_table(spark, root, LAYERS))


def resource_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return resource_inventory(read_table(spark, root, RESOURCES), read_table(spark, root, DOCS))


def extract_resources_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_resources(read_table(spark, root, RESOURCES))


def extract_xmp_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_xmp(read_table(spark, root, RESOURCES))


def extract_thumbnails_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_thumbnails(read_table(spark, root, RESOURCES))


def extract_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_blocks(read_table(spark, root, BLOCKS), read_table(spark, root, LAYERS))


def layer_color_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return layer_color_labels(read_table(spark, root, BLOCKS), read_table(spark, root, LAYERS))
