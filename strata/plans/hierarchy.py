"""Folder hierarchy of layer lists.

In index order a hidden divider (type 1) opens a folder, the folder's
contents follow and the folder record (type 2) closes it: the list is a
bracket sequence.  ``nest`` is the running count of +1 per divider and -1 per
folder.  A document is balanced when ``nest`` never drops below 0 and ends
at 0; hierarchy jobs only answer for balanced documents.

With ``level`` = nest for a divider and nest + 1 for a folder, the brackets
at one level alternate divider, folder, divider, folder ... so

* a folder's divider (its span start) is the nearest divider before it at
  the folder's level, and
* the folder at nesting level k - 1 that encloses a layer is the nearest
  folder after the layer at level k.

Both are nearest-neighbour searches within (doc_id, level), run with the
skew-safe ``blocked_scan``; no join ever pairs layers with all folders of a
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import DIVIDER, FOLDER, display_name, path_form
from strata.plans.scan import DEFAULT_BLOCK_SIZE, block_carries, blocked_scan, finish_scan, local_scan


def with_nesting(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``layers`` (any columns, including doc_id, layer_idx, layer_type) plus
    ``nest`` and the document's ``balanced`` flag.

    The document-level checks (minimum nest, final nest) are computed from
    the per-block summary, so no per-document aggregate is joined back to
    the layer rows.
    """
    aggs = {"nest": ("sum", F.when(F.col("layer_type") == DIVIDER, 1)
                     .when(F.col("layer_type") == FOLDER, -1).otherwise(0))}
    local = local_scan(layers, ["doc_id"], "layer_idx", aggs, block_size=block_size)
    carries = block_carries(local, ["doc_id"], aggs, extra=[F.min("_scan_l_nest").alias("_blk_min")])
    doc = Window.partitionBy("doc_id")
    start = F.coalesce(F.col("_scan_c_nest"), F.lit(0))
    carries = carries.withColumn(
        "balanced", (F.min(start + F.col("_blk_min")).over(doc) >= 0)
        & (F.sum("_scan_t_nest").over(doc) == 0)).drop("_blk_min")
    out = finish_scan(local, carries, ["doc_id"], aggs)
    return out.withColumn("nest", F.col("nest").cast("int"))


def nesting(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """doc_id, layer_idx, nest (inclusive running bracket count) and the
    document's ``balanced`` flag, for every layer."""
    return with_nesting(layers.select("doc_id", "layer_idx", "layer_type"), block_size) \
        .select("doc_id", "layer_idx", "nest", "balanced")


def balanced_layers(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Layers of balanced documents, with their ``nest``."""
    return with_nesting(layers, block_size).filter("balanced").drop("balanced")


def folder_starts(tree: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """doc_id, layer_idx, start for every folder of ``tree`` (layers with nest)."""
    rows = tree.filter(F.col("layer_type").isin(DIVIDER, FOLDER)).select(
        "doc_id", "layer_idx", "layer_type",
        F.when(F.col("layer_type") == DIVIDER, F.col("nest"))
         .otherwise(F.col("nest") + 1).alias("level"),
        F.when(F.col("layer_type") == DIVIDER, F.col("layer_idx")).alias("_opener"))
    scanned = blocked_scan(rows, ["doc_id", "level"], "layer_idx",
                           {"start": ("max", "_opener")}, block_size=block_size)
    return (scanned.filter(F.col("layer_type") == FOLDER)
            .select("doc_id", "layer_idx", F.col("start").cast("int").alias("start")))


def ancestors(tree: DataFrame, all_levels: bool, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Enclosing folders of each layer.

    Returns doc_id, layer_idx, level, anc_idx, anc_name (the folder's path
    form) and anc_layer_id.  Level 1 is the outermost folder and level
    ``nest`` the innermost (the parent).  With ``all_levels`` false only the
    parent row is produced.
    """
    closers = tree.filter(F.col("layer_type") == FOLDER).select(
        "doc_id", "layer_idx", (F.col("nest") + 1).alias("level"),
        F.struct(F.col("layer_idx").alias("idx"),
                 path_form(display_name()).alias("name"),
                 F.col("layer_id").alias("layer_id")).alias("_closer"),
        F.lit(False).alias("_query"))
    deep = tree.filter(F.col("nest") >= 1)
    if all_levels:
        queries = deep.select("doc_id", "layer_idx",
                              F.explode(F.sequence(F.lit(1), F.col("nest"))).alias("level"))
    else:
        queries = deep.select("doc_id", "layer_idx", F.col("nest").alias("level"))
    queries = queries.select("doc_id", "layer_idx", "level",
                             F.lit(None).cast(closers.schema["_closer"].dataType).alias("_closer"),
                             F.lit(True).alias("_query"))
    scanned = blocked_scan(closers.unionByName(queries), ["doc_id", "level"], "layer_idx",
                           {"_anc": ("min", "_closer")}, descending=True, block_size=block_size)
    return scanned.filter("_query").select(
        "doc_id", "layer_idx", "level",
        F.col("_anc.idx").alias("anc_idx"), F.col("_anc.name").alias("anc_name"),
        F.col("_anc.layer_id").alias("anc_layer_id"))


def group_spans(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(start, count) per layer of balanced documents: a folder spans from its
    divider to itself, anything else spans itself."""
    tree = balanced_layers(layers.select("doc_id", "layer_idx", "layer_type"), block_size)
    starts = folder_starts(tree, block_size)
    return (tree.join(starts, ["doc_id", "layer_idx"], "left")
            .select("doc_id", "layer_idx",
                    F.coalesce("start", "layer_idx").alias("start"),
                    (F.col("layer_idx") - F.coalesce("start", "layer_idx") + 1).alias("count")))


def layer_hierarchy(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """parent_index, group_layer_id and depth of every layer of balanced documents."""
    tree = balanced_layers(
        layers.select("doc_id", "layer_idx", "layer_type", "layer_id", "name_unicode", "name_legacy"),
        block_size)
    parents = ancestors(tree, all_levels=False, block_size=block_size)
    return (tree.join(parents, ["doc_id", "layer_idx"], "left")
            .select("doc_id", "layer_idx",
                    F.coalesce("anc_idx", F.lit(-1)).alias("parent_index"),
                    F.col("anc_layer_id").alias("group_layer_id"),
                    F.col("nest").alias("depth")))


def layer_paths(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, carry: tuple[str, ...] = (),
                only_type: int | None = None) -> DataFrame:
    """dir and leaf of every layer of balanced documents.

    dir is 'root/' plus the path form and '/' of each enclosing folder,
    outermost first; leaf is the layer's own path form.  ``carry`` columns of
    ``layers`` are passed through; ``only_type`` keeps one layer type.
    """
    base = ["doc_id", "layer_idx", "layer_type", "layer_id", "name_unicode", "name_legacy"]
    tree = balanced_layers(layers.select(*base, *[c for c in carry if c not in base]), block_size)
    anc = ancestors(tree, all_levels=True, block_size=block_size)
    if only_type is not None:
        tree = tree.filter(F.col("layer_type") == only_type)
        anc = anc.join(tree.select("doc_id", "layer_idx"), ["doc_id", "layer_idx"], "left_semi")
    dirs = anc.groupBy("doc_id", "layer_idx").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("level", "anc_name"))),
                        lambda s: F.concat(s["anc_name"], F.lit("/"))), "").alias("_dir"))
    return (tree.join(dirs, ["doc_id", "layer_idx"], "left")
            .select("doc_id", "layer_idx", "layer_type",
                    F.concat(F.lit("root/"), F.coalesce("_dir", F.lit(""))).alias("dir"),
                    path_form(display_name()).alias("leaf"), *carry))


def tree_info(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """doc_id, layer_idx, layer_type, start, parent_index for every layer of
    balanced documents, from one nesting pass."""
    tree = balanced_layers(layers.select("doc_id", "layer_idx", "layer_type", "layer_id", "name_unicode",
                                         "name_legacy"), block_size)
    starts = folder_starts(tree, block_size)
    parents = ancestors(tree, all_levels=False, block_size=block_size).select(
        "doc_id", "layer_idx", F.col("anc_idx").alias("parent_index"))
    return (tree.join(starts, ["doc_id", "layer_idx"], "left").join(parents, ["doc_id", "layer_idx"], "left")
            .select("doc_id", "layer_idx", "layer_type", F.coalesce("start", "layer_idx").alias("start"),
                    F.coalesce("parent_index", F.lit(-1)).alias("parent_index")))
