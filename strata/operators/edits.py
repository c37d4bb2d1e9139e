"""Editors: apply tables of layer edits to a corpus.

An edit names a layer by ``layer_idx`` in the corpus as given.  Field edits
(names, opacities, blend modes, masks) take, per layer and field, the
non-null value with the highest ``edit_seq``.  Structural edits (moves,
deletes, copies, inserts) apply one edit per document per call, the one with
the lowest ``edit_seq``; the others are rejected and can be replayed by
calling again.  Every editor reports what it did; a rejected edit changes
nothing.

Index arithmetic for moves is closed-form per layer, so a document's layers
are never gathered in one place; running counts use the skew-safe
``blocked_scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import blend
from strata.functions.columns import DIVIDER, display_name, height, width
from strata.operators.replay import MOVES, replay
from strata.plans import hierarchy
from strata.plans.scan import DEFAULT_BLOCK_SIZE, blocked_scan
from strata.session import materialize
from strata.sources.corpus import (BLOCKS, DOCS, LAYER_KEY, LAYERS, PLANES, TEXTS, NewVersion, read_edits,
                                   read_table, unique_edits, with_digest)

# Per-edit outcome table shared by the structural editors.
OUTCOME_COLUMNS = ["edit_id", "doc_id", "edit_seq", "ok", "reason"]


def edits_of(edits: DataFrame, *actions: str) -> DataFrame:
    """Edits of some actions, without resent rows.  Other actions, and their
    pixels, go before the shuffle that finds repeats."""
    return unique_edits(edits.filter(F.col("action").isin(*actions)))


def layer_counts(layers: DataFrame) -> DataFrame:
    return layers.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.max("layer_key").alias("max_key"))


def latest(value: Column, when: Column | None = None) -> Column:
    """Aggregate: the value with the highest edit_seq (then edit_id) among
    rows where ``when`` holds and the value is not null."""
    cond = value.isNotNull() if when is None else (when & value.isNotNull())
    return F.max(F.when(cond, F.struct(F.col("edit_seq").alias("s"), F.col("edit_id").alias("i"),
                                       value.alias("v"))))["v"]


def _existing(layers: DataFrame, *cols: str) -> DataFrame:
    return layers.select("doc_id", "layer_idx", *cols).withColumn("_exists", F.lit(True))


# Field edits ------------------------------------------------------------------

def rename_layers(edits: DataFrame, layers: DataFrame) -> DataFrame:
    """doc_id, layer_idx, edit_seq, ok, name for each renamed position."""
    e = edits_of(edits, "rename").filter(F.col("name").isNotNull())
    win = e.groupBy("doc_id", "layer_idx").agg(
        F.max(F.struct("edit_seq", "edit_id", "name")).alias("w"))
    out = win.join(_existing(layers), ["doc_id", "layer_idx"], "left")
    ok = F.coalesce("_exists", F.lit(False))
    return out.select("doc_id", "layer_idx", F.col("w.edit_seq").alias("edit_seq"), ok.alias("ok"),
                      F.when(ok, F.col("w.name")).alias("name"))


def apply_renames(layers: DataFrame, renamed: DataFrame) -> DataFrame:
    r = renamed.filter("ok").select("doc_id", "layer_idx", F.col("name").alias("_new"))
    return (layers.join(r, ["doc_id", "layer_idx"], "left")
            .withColumn("name_legacy", F.coalesce("_new", "name_legacy"))
            .withColumn("name_unicode", F.when(F.col("_new").isNotNull(), F.col("_new"))
                        .otherwise(F.col("name_unicode")))
            .select(*layers.columns))


def clamp_byte(c: Column) -> Column:
    """The value within 0..255; null stays null, which ``greatest`` alone
    would turn into 0."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0)), F.lit(255)))


def update_layer_properties(edits: DataFrame, layers: DataFrame) -> DataFrame:
    e = edits_of(edits, "set_opacity", "set_fill_opacity", "set_clipping", "set_visible")
    a = F.col("action")
    agg = e.groupBy("doc_id", "layer_idx").agg(
        latest(F.col("opacity"), a == "set_opacity").alias("_op"),
        latest(F.col("opacity"), a == "set_fill_opacity").alias("_fop"),
        latest(F.col("clipping"), a == "set_clipping").alias("_clip"),
        latest(F.col("visible"), a == "set_visible").alias("_vis"))
    agg = agg.filter(F.coalesce(F.col("_op").isNotNull() | F.col("_fop").isNotNull()
                                | F.col("_clip").isNotNull() | F.col("_vis").isNotNull(), F.lit(False)))
    out = agg.join(_existing(layers, "opacity", "fill_opacity", "clipping", "flags"),
                   ["doc_id", "layer_idx"], "left")
    ok = F.coalesce("_exists", F.lit(False))
    flags = (F.when(F.col("_vis") == F.lit(True), F.col("flags").bitwiseAND(F.lit(~2)))
             .when(F.col("_vis") == F.lit(False), F.col("flags").bitwiseOR(F.lit(2)))
             .otherwise(F.col("flags")))
    return out.select(
        "doc_id", "layer_idx", ok.alias("ok"),
        F.when(ok, F.coalesce(clamp_byte(F.col("_op")), F.col("opacity"))).alias("opacity"),
        F.when(ok, F.coalesce(clamp_byte(F.col("_fop")), F.col("fill_opacity"))).alias("fill_opacity"),
        F.when(ok, F.coalesce(F.when(F.col("_clip") != 0, 1).when(F.col("_clip") == 0, 0),
                              F.col("clipping"))).alias("clipping"),
        F.when(ok, flags).alias("flags"))


def apply_property_updates(layers: DataFrame, updates: DataFrame) -> DataFrame:
    u = updates.filter("ok").select("doc_id", "layer_idx", *[F.col(c).alias(f"_n_{c}") for c in
                                                            ("opacity", "fill_opacity", "clipping", "flags")])
    out = layers.join(u, ["doc_id", "layer_idx"], "left")
    for c in ("opacity", "fill_opacity", "clipping", "flags"):
        out = out.withColumn(c, F.coalesce(f"_n_{c}", c))
    return out.select(*layers.columns)


def set_blend_modes(edits: DataFrame, layers: DataFrame) -> DataFrame:
    e = edits_of(edits, "set_blend_mode").filter(F.col("blend_id").isNotNull() | F.col("blend_key").isNotNull())
    win = e.groupBy("doc_id", "layer_idx").agg(
        F.max(F.struct("edit_seq", "edit_id", "blend_id", "blend_key")).alias("w"))
    key = F.when(F.col("w.blend_id").isNotNull(), blend.mode_key(F.col("w.blend_id"))) \
        .when(F.length("w.blend_key") == 4, F.col("w.blend_key"))
    out = win.join(_existing(layers), ["doc_id", "layer_idx"], "left").withColumn("_key", key)
    ok = F.coalesce("_exists", F.lit(False)) & F.col("_key").isNotNull()
    return out.select("doc_id", "layer_idx", ok.alias("ok"), F.when(ok, F.col("_key")).alias("blend_key"),
                      F.when(ok, blend.mode_id(F.col("_key"))).alias("mode_id"))


def apply_blend_modes(layers: DataFrame, updates: DataFrame) -> DataFrame:
    u = updates.filter("ok").select("doc_id", "layer_idx", F.col("blend_key").alias("_k"))
    return (layers.join(u, ["doc_id", "layer_idx"], "left")
            .withColumn("blend_key", F.coalesce("_k", "blend_key")).select(*layers.columns))


def update_masks(edits: DataFrame, layers: DataFrame) -> DataFrame:
    e = edits_of(edits, "set_mask")
    agg = e.groupBy("doc_id", "layer_idx").agg(
        latest(F.col("mask_disabled")).alias("_dis"), latest(F.col("mask_density")).alias("_den"),
        latest(F.col("mask_feather")).alias("_fea"), latest(F.col("mask_default_color")).alias("_def"))
    agg = agg.filter(F.col("_dis").isNotNull() | F.col("_den").isNotNull() | F.col("_fea").isNotNull()
                     | F.col("_def").isNotNull())
    out = agg.join(_existing(layers, "mask"), ["doc_id", "layer_idx"], "left")
    ok = F.coalesce("_exists", F.lit(False)) & F.col("mask").isNotNull()
    flags = (F.when(F.col("_dis") == F.lit(True), F.col("mask.flags").bitwiseOR(F.lit(2)))
             .when(F.col("_dis") == F.lit(False), F.col("mask.flags").bitwiseAND(F.lit(~2)))
             .otherwise(F.col("mask.flags")))
    return out.select(
        "doc_id", "layer_idx", ok.alias("ok"), F.when(ok, flags).alias("mask_flags"),
        F.when(ok, F.coalesce(clamp_byte(F.col("_den")), F.col("mask.user_density"))).alias("user_density"),
        F.when(ok, F.coalesce(F.col("_fea"), F.col("mask.user_feather"))).alias("user_feather"),
        F.when(ok, F.coalesce(clamp_byte(F.col("_def")), F.col("mask.default_color"))).alias("default_color"))


def apply_mask_updates(layers: DataFrame, updates: DataFrame) -> DataFrame:
    u = updates.filter("ok").select("doc_id", "layer_idx", F.struct(
        "mask_flags", "user_density", "user_feather", "default_color").alias("_m"))
    out = layers.join(u, ["doc_id", "layer_idx"], "left")
    mask = F.when(F.col("_m").isNotNull(), F.col("mask")
                  .withField("flags", F.col("_m.mask_flags"))
                  .withField("user_density", F.col("_m.user_density"))
                  .withField("user_feather", F.col("_m.user_feather"))
                  .withField("default_color", F.col("_m.default_color"))).otherwise(F.col("mask"))
    return out.withColumn("mask", mask).select(*layers.columns)


# Structural edits -------------------------------------------------------------

def first_per_doc(edits: DataFrame) -> DataFrame:
    """Mark the lowest-edit_seq edit of each document (``_first``)."""
    firsts = edits.groupBy("doc_id").agg(F.min(F.struct("edit_seq", "edit_id")).alias("_f"))
    return edits.join(firsts, "doc_id").withColumn(
        "_first", (F.col("edit_id") == F.col("_f.edit_id"))).drop("_f")


def _outcomes(e: DataFrame, ok: Column, reason: Column) -> DataFrame:
    return e.select("edit_id", "doc_id", "edit_seq", ok.alias("ok"),
                    F.when(~ok, reason).alias("reason"))


def range_move_index(i: Column, f: Column, k: Column, to: Column) -> Column:
    """New index of layer ``i`` when [f, f + k) moves to ``to`` counted
    before removal."""
    t = F.when(to >= f + k, to - k).otherwise(to)
    j = F.when(i >= f + k, i - k).otherwise(i)
    return F.when((i >= f) & (i < f + k), t + i - f).when(j >= t, j + k).otherwise(j)


def _range_params(e: DataFrame) -> DataFrame:
    """Normalise move edits to (f, k, to-before-removal) and a validity flag."""
    f, to = F.col("layer_idx"), F.col("to_idx")
    n = F.col("n")
    single_ok = (f >= 0) & (f < n) & (to >= 0) & (to < n)
    k = F.coalesce(F.col("count"), F.lit(0))
    range_ok = (k >= 1) & (f >= 0) & (f + k <= n) & (to >= 0) & (to <= n) & ~((f < to) & (to < f + k))
    is_single = F.col("action") == "move"
    return e.withColumn("_f", f) \
        .withColumn("_k", F.when(is_single, F.lit(1)).otherwise(k)) \
        .withColumn("_to", F.when(is_single, F.when(to > f, to + 1).otherwise(to)).otherwise(to)) \
        .withColumn("_valid", F.coalesce(F.when(is_single, single_ok).otherwise(range_ok), F.lit(False)))


def _move(edits: DataFrame, layers: DataFrame, action: str) -> tuple[DataFrame, DataFrame]:
    e = first_per_doc(edits_of(edits, action)).join(layer_counts(layers), "doc_id", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    e = _range_params(e)
    applied = F.col("_first") & F.col("_valid")
    outcomes = _outcomes(e, applied, F.when(~F.col("_first"), "not the first edit of the document in this call")
                         .otherwise("index out of range"))
    a = e.filter(applied).select("doc_id", "_f", "_k", "_to")
    moved = layers.select("doc_id", "layer_key", "layer_idx").join(a, "doc_id").select(
        "doc_id", "layer_key", F.col("layer_idx").alias("old_idx"),
        range_move_index(F.col("layer_idx"), F.col("_f"), F.col("_k"), F.col("_to")).cast("int").alias("new_idx"))
    return moved, outcomes


def move_layers(edits: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move one layer per document; ``to_idx`` counts after removal.
    Returns (doc_id, layer_key, old_idx, new_idx) and outcomes."""
    return _move(edits, layers, "move")


def move_layer_ranges(edits: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move [layer_idx, layer_idx + count) per document; ``to_idx`` counts
    before removal."""
    return _move(edits, layers, "move_range")


def move_siblings(edits: DataFrame, layers: DataFrame,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Swap a layer (a folder with its whole span) with its adjacent sibling.

    Returns per edit (edit_id, doc_id, layer_idx, ok, new_idx), and the moved
    layers (doc_id, layer_key, old_idx, new_idx)."""
    # the edits (one row per edit) and the hierarchy of the documents they
    # touch are each used several times below, so both are written once
    own = edits_of(edits, "move_sibling").drop("n", "max_key", "_first", "step")
    e, _ = materialize(first_per_doc(own).join(layer_counts(layers), "doc_id", "left"), "sibling-edits")
    info, _ = materialize(hierarchy.tree_info(layers.join(e.select("doc_id").distinct(), "doc_id", "left_semi"),
                                              block_size), "sibling-tree")
    me = info.select("doc_id", "layer_idx", F.col("layer_type").alias("_type"),
                     F.col("start").alias("_start"), F.col("parent_index").alias("_parent"))
    above = info.select("doc_id", (F.col("layer_idx") - 1).alias("layer_idx"),
                        F.col("layer_type").alias("_up_type"), F.col("layer_idx").alias("_up_idx"))
    # the sibling above starting at i + 1 ends at the folder whose span starts there
    up_top = info.filter(F.col("start") < F.col("layer_idx")).select(
        "doc_id", (F.col("start") - 1).alias("layer_idx"), F.col("layer_idx").alias("_up_folder"))
    e = e.join(me, ["doc_id", "layer_idx"], "left").join(above, ["doc_id", "layer_idx"], "left") \
        .join(up_top, ["doc_id", "layer_idx"], "left")
    below = info.select("doc_id", (F.col("layer_idx") + 1).alias("_start"),
                        F.col("layer_type").alias("_dn_type"), F.col("start").alias("_dn_start"))
    e = e.join(below, ["doc_id", "_start"], "left")
    up = F.coalesce(F.col("up"), F.lit(True))
    has_up = F.col("_up_idx").isNotNull() & (F.col("_up_idx") != F.col("_parent"))
    has_dn = F.col("_dn_type").isNotNull() & (F.col("_dn_type") != DIVIDER)
    sib_top = F.when(F.col("_up_type") == DIVIDER, F.col("_up_folder")).otherwise(F.col("_up_idx"))
    movable = F.col("_type").isNotNull() & (F.col("_type") != DIVIDER)
    ok = F.col("_first") & movable & F.when(up, has_up).otherwise(has_dn)
    ok = F.coalesce(ok, F.lit(False))
    k = F.col("layer_idx") - F.col("_start") + 1
    to = F.when(up, sib_top + 1).otherwise(F.col("_dn_start"))
    e = e.withColumn("ok", ok).withColumn("_f", F.col("_start")).withColumn("_k", k).withColumn("_to", to)
    new_idx = F.when(F.col("ok"), range_move_index(F.col("layer_idx"), F.col("_f"), F.col("_k"), F.col("_to"))) \
        .otherwise(F.lit(-1))
    result = e.select("edit_id", "doc_id", "layer_idx", "ok", new_idx.cast("int").alias("new_idx"),
                      "edit_seq", "_f", "_k", "_to")
    a = result.filter("ok").select("doc_id", "_f", "_k", "_to")
    moved = layers.select("doc_id", "layer_key", "layer_idx").join(a, "doc_id").select(
        "doc_id", "layer_key", F.col("layer_idx").alias("old_idx"),
        range_move_index(F.col("layer_idx"), F.col("_f"), F.col("_k"), F.col("_to")).cast("int").alias("new_idx"))
    return result.select("edit_id", "doc_id", "layer_idx", "ok", "new_idx"), moved


def delete_layers(edits: DataFrame, layers: DataFrame,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Delete the named layer records; all edits of a document apply together.

    Returns the remaining layers of affected documents (doc_id, layer_key,
    old_idx, new_idx) and outcomes."""
    e = edits_of(edits, "delete")
    e = e.join(_existing(layers, "layer_key"), ["doc_id", "layer_idx"], "left")
    ok = F.coalesce("_exists", F.lit(False))
    outcomes = _outcomes(e, ok, F.lit("no layer at this index"))
    gone = e.filter(ok).select("doc_id", "layer_idx").distinct().withColumn("_gone", F.lit(1))
    affected = layers.join(gone.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", "layer_key", "layer_idx") \
        .join(gone, ["doc_id", "layer_idx"], "left").withColumn("_gone", F.coalesce("_gone", F.lit(0)))
    counted = blocked_scan(affected, ["doc_id"], "layer_idx", {"_below": ("sum", "_gone")},
                           block_size=block_size)
    remaining = counted.filter(F.col("_gone") == 0).select(
        "doc_id", "layer_key", F.col("layer_idx").alias("old_idx"),
        (F.col("layer_idx") - F.col("_below")).cast("int").alias("new_idx"))
    return remaining, outcomes


def duplicate_layers(edits: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert a copy of a layer directly above it (one edit per document).

    Returns (doc_id, layer_key, new_idx, layer_id, is_copy) for affected
    documents, the copies as (doc_id, src_key, new_key, new_idx), and outcomes."""
    e = first_per_doc(edits_of(edits, "duplicate")).join(layer_counts(layers), "doc_id", "left")
    e = e.join(_existing(layers, "layer_key"), ["doc_id", "layer_idx"], "left")
    ok = F.col("_first") & F.coalesce("_exists", F.lit(False))
    outcomes = _outcomes(e, ok, F.when(~F.col("_first"), "not the first edit of the document in this call")
                         .otherwise("no layer at this index"))
    a = e.filter(ok).select("doc_id", F.col("layer_idx").alias("_src_idx"), F.col("layer_key").alias("_src_key"),
                            (F.col("max_key") + 1).alias("_new_key"))
    shifted = layers.select("doc_id", "layer_key", "layer_idx", "layer_id").join(a, "doc_id").select(
        "doc_id", "layer_key",
        F.when(F.col("layer_idx") > F.col("_src_idx"), F.col("layer_idx") + 1).otherwise(F.col("layer_idx"))
        .alias("new_idx"), "layer_id", F.lit(False).alias("is_copy"))
    copies = a.select("doc_id", F.col("_new_key").alias("layer_key"), (F.col("_src_idx") + 1).alias("new_idx"),
                      F.lit(-1).alias("layer_id"), F.lit(True).alias("is_copy"))
    mapping = a.select("doc_id", F.col("_src_key").alias("src_key"), F.col("_new_key").alias("new_key"),
                       (F.col("_src_idx") + 1).alias("new_idx"))
    return shifted.unionByName(copies), mapping, outcomes


def copy_child_rows(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows of a child table (planes, texts, blocks) copied to new layer keys.

    ``mapping`` holds (doc_id, src_key, new_key) or, across documents,
    (src_doc_id, src_key, doc_id, new_key)."""
    if "src_doc_id" not in mapping.columns:
        mapping = mapping.withColumn("src_doc_id", F.col("doc_id"))
    m = mapping.select(F.col("src_doc_id").alias("_sd"), F.col("src_key").alias("_sk"),
                       F.col("doc_id").alias("_dd"), F.col("new_key").alias("_nk"))
    j = df.join(m, (df.doc_id == m._sd) & (df.layer_key == m._sk))
    return j.withColumn("doc_id", F.col("_dd")).withColumn("layer_key", F.col("_nk")).select(*df.columns)


def copied_layers(layers: DataFrame, copies: DataFrame) -> DataFrame:
    """Layer rows of ``copies`` (as in ``copy_child_rows``, with new_idx),
    without an id of their own yet."""
    at = copies.select("doc_id", F.col("new_key").alias("layer_key"), F.col("new_idx").alias("_at"))
    return copy_child_rows(layers, copies).join(at, ["doc_id", "layer_key"]).withColumns(
        {"layer_idx": F.col("_at").cast("int"), "layer_id": F.lit(-1)}).select(*layers.columns)


def _insert_position(to: Column, n: Column) -> Column:
    return F.when(to < 0, n).otherwise(to)


def copy_layers(edits: DataFrame, docs: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copy a layer from another document (one edit per destination document).

    Returns per edit (edit_id, doc_id, ok, new_idx, layer_key, name, width,
    height), the copies as (src_doc_id, src_key, doc_id, new_key, new_idx),
    and outcomes."""
    e = first_per_doc(edits_of(edits, "copy_from")).join(layer_counts(layers), "doc_id", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0))).withColumn("max_key", F.coalesce("max_key", F.lit(-1)))
    src = layers.select(F.col("doc_id").alias("src_doc_id"), F.col("layer_idx").alias("src_layer_idx"),
                        F.col("layer_key").alias("src_key"), display_name().alias("_name"),
                        width().alias("_w"), height().alias("_h"))
    dmode = docs.select("doc_id", F.col("color_mode").alias("_dm"), F.col("depth").alias("_dd"))
    smode = docs.select(F.col("doc_id").alias("src_doc_id"), F.col("color_mode").alias("_sm"),
                        F.col("depth").alias("_sdp"))
    e = e.join(src, ["src_doc_id", "src_layer_idx"], "left").join(dmode, "doc_id", "left") \
        .join(smode, "src_doc_id", "left")
    pos = _insert_position(F.col("to_idx"), F.col("n"))
    ok = F.coalesce(F.col("_first") & F.col("src_key").isNotNull() & (F.col("_dm") == F.col("_sm"))
                    & (F.col("_dd") == F.col("_sdp")) & F.col("to_idx").isNotNull() & (F.col("to_idx") <= F.col("n")),
                    F.lit(False))
    e = e.withColumn("ok", ok)
    result = e.select("edit_id", "doc_id", "ok", F.when(ok, pos).cast("int").alias("new_idx"),
                      F.when(ok, F.col("max_key") + 1).cast("int").alias("layer_key"),
                      F.when(ok, F.col("_name")).alias("name"), F.when(ok, F.col("_w")).alias("width"),
                      F.when(ok, F.col("_h")).alias("height"))
    reason = (F.when(~F.col("_first"), "not the first edit of the document in this call")
              .when(F.col("src_key").isNull(), "no source layer")
              .when(F.coalesce((F.col("_dm") != F.col("_sm")) | (F.col("_dd") != F.col("_sdp")), F.lit(True)),
                    "colour mode or depth differ")
              .otherwise("destination index out of range"))
    outcomes = _outcomes(e, F.col("ok"), reason)
    copies = e.filter("ok").select("src_doc_id", "src_key", "doc_id", (F.col("max_key") + 1).alias("new_key"),
                                   pos.alias("new_idx"))
    return result, copies, outcomes


def shifted_layers(layers: DataFrame, inserts: DataFrame) -> DataFrame:
    """The layers that inserts (doc_id, new_idx) push up, at their new place."""
    at = inserts.select("doc_id", F.col("new_idx").alias("_at"))
    return layers.join(at, "doc_id").filter(F.col("layer_idx") >= F.col("_at")).withColumn(
        "layer_idx", F.col("layer_idx") + 1).select(*layers.columns)


def add_layers(edits: DataFrame, docs: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New pixel layers from raw BGRA rasters (one edit per document).

    Returns per edit (edit_id, doc_id, ok, new_idx, layer_key, top, left,
    bottom, right), the accepted requests with their BGRA bytes, and
    outcomes."""
    e = first_per_doc(edits_of(edits, "add_layer")).join(layer_counts(layers), "doc_id", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0))).withColumn("max_key", F.coalesce("max_key", F.lit(-1)))
    e = e.join(docs.select("doc_id", F.col("color_mode").alias("_cm"), F.col("depth").alias("_dp")), "doc_id", "left")
    size_ok = (F.col("width") >= 1) & (F.col("height") >= 1) & \
        (F.octet_length("bgra") == F.col("width").cast("long") * F.col("height") * 4)
    mode_ok = (F.col("_cm") == 3) & (F.col("_dp") == 8)
    pos_ok = F.col("to_idx").isNull() | (F.col("to_idx") <= F.col("n"))
    ok = F.coalesce(F.col("_first") & size_ok & mode_ok & pos_ok, F.lit(False))
    pos = F.coalesce(_insert_position(F.col("to_idx"), F.col("n")), F.col("n"))
    e = e.withColumn("ok", ok).withColumn("_pos", pos)
    result = e.select("edit_id", "doc_id", "ok", F.when(ok, F.col("_pos")).cast("int").alias("new_idx"),
                      F.when(ok, F.col("max_key") + 1).cast("int").alias("layer_key"),
                      F.when(ok, F.col("top")).alias("top"), F.when(ok, F.col("left")).alias("left"),
                      F.when(ok, F.col("top") + F.col("height")).alias("bottom"),
                      F.when(ok, F.col("left") + F.col("width")).alias("right"))
    reason = (F.when(~F.col("_first"), "not the first edit of the document in this call")
              .when(~F.coalesce(size_ok, F.lit(False)), "raster size does not match its bytes")
              .when(~F.coalesce(mode_ok, F.lit(False)), "document is not 8-bit RGB")
              .otherwise("destination index out of range"))
    outcomes = _outcomes(e, F.col("ok"), reason)
    accepted = e.filter("ok").select("doc_id", F.col("_pos").alias("new_idx"),
                                     (F.col("max_key") + 1).alias("layer_key"), "name", "top", "left",
                                     "width", "height", "bgra")
    return result, accepted, outcomes


def new_layer_rows(accepted: DataFrame, layers_schema_df: DataFrame, **given: Column) -> DataFrame:
    """doc_layers rows for layers added by ``add_layers``; ``given`` columns replace
    the look of a new layer."""
    cols = {
        "doc_id": F.col("doc_id"), "layer_key": F.col("layer_key").cast("int"),
        "layer_idx": F.col("new_idx").cast("int"), "layer_id": F.lit(-1), "layer_type": F.lit(0),
        "name_legacy": F.col("name"), "name_unicode": F.col("name"), "top": F.col("top"),
        "left": F.col("left"), "bottom": F.col("top") + F.col("height"),
        "right": F.col("left") + F.col("width"), "opacity": F.lit(255), "fill_opacity": F.lit(255),
        "clipping": F.lit(0), "flags": F.lit(0), "blend_key": F.lit("norm"),
        "channel_ids": F.array(F.lit(-1), F.lit(0), F.lit(1), F.lit(2)),
    } | given
    schema = layers_schema_df.schema
    return accepted.select(*[
        (cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


# Jobs over a corpus folder ---------------------------------------------------
#
# Each writes a version of the corpus, with the rows that it changed and its
# report, to ``out`` or to a new folder in shared storage, and returns the report.

CHILD_TABLES = (PLANES, TEXTS, BLOCKS)


def _edit_fields(spark: SparkSession, root: str, out: str | None, edit, apply) -> DataFrame:
    version, layers = NewVersion(spark, edit.__name__, out), read_table(spark, root, LAYERS)
    report = version.write("report", edit(read_edits(spark, root), layers))
    version.change(LAYERS, apply(edited_layers(layers, report), report))
    version.finish(root)
    return report


def edited_layers(layers: DataFrame, report: DataFrame) -> DataFrame:
    """The layers that accepted edits of a report name."""
    return layers.join(report.filter("ok").select("doc_id", "layer_idx"), ["doc_id", "layer_idx"], "left_semi")


def rename_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _edit_fields(spark, root, out, rename_layers, apply_renames)


def update_layer_properties_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _edit_fields(spark, root, out, update_layer_properties, apply_property_updates)


def set_blend_modes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _edit_fields(spark, root, out, set_blend_modes, apply_blend_modes)


def update_masks_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _edit_fields(spark, root, out, update_masks, apply_mask_updates)


def moved_layers(layers: DataFrame, report: DataFrame) -> DataFrame:
    """The layers whose place differs from before, at their new one."""
    moved = report.filter(F.col("old_idx") != F.col("new_idx")).select(*LAYER_KEY, "new_idx")
    return layers.join(moved, LAYER_KEY).withColumn("layer_idx", F.col("new_idx")).select(*layers.columns)


def _reorder(spark: SparkSession, root: str, out: str | None, move) -> DataFrame:
    version, layers = NewVersion(spark, move.__name__, out), read_table(spark, root, LAYERS)
    moved, outcomes = move(read_edits(spark, root), layers)
    report = version.write("report", moved)
    version.write("outcomes", outcomes)
    version.change(LAYERS, moved_layers(layers, report))
    version.finish(root)
    return report


def move_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _reorder(spark, root, out, move_layers)


def move_layer_ranges_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _reorder(spark, root, out, move_layer_ranges)


def move_siblings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    version, layers = NewVersion(spark, "move_siblings", out), read_table(spark, root, LAYERS)
    result, moved = move_siblings(read_edits(spark, root), layers)
    version.change(LAYERS, moved_layers(layers, moved))
    report = version.write("report", result)
    version.finish(root)
    return report


def delete_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    version, layers = NewVersion(spark, "delete_layers", out), read_table(spark, root, LAYERS)
    edits = read_edits(spark, root)
    remaining, outcomes = delete_layers(edits, layers)
    report = version.write("report", remaining)
    version.write("outcomes", outcomes)
    deleted = version.write("deleted", layers.join(edits_of(edits, "delete"), ["doc_id", "layer_idx"], "left_semi")
                            .select(*LAYER_KEY))
    version.change(LAYERS, moved_layers(layers, report), gone=deleted)
    for name in CHILD_TABLES:
        version.change(name, gone=deleted)
    version.finish(root)
    return report


def write_copies(version: NewVersion, root: str, copies: DataFrame) -> None:
    """Texts, blocks and planes of copied layers (as in ``copy_child_rows``).  Only
    the planes' digests meet the copies: a layer's pixels are read and stored
    once, not once for each document that gets them."""
    for name in (TEXTS, BLOCKS):
        version.change(name, copy_child_rows(read_table(version.spark, root, name), copies))
    source = F.col("src_doc_id" if "src_doc_id" in copies.columns else "doc_id")
    planes = with_digest(read_table(version.spark, root, PLANES).join(
        copies.select(source.alias("doc_id"), F.col("src_key").alias("layer_key")), LAYER_KEY, "left_semi"))
    version.change(PLANES, copy_child_rows(planes.drop("data"), copies), pixels=planes)


def duplicate_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    version, layers = NewVersion(spark, "duplicate_layers", out), read_table(spark, root, LAYERS)
    result, copies, outcomes = duplicate_layers(read_edits(spark, root), layers)
    report = version.write("report", result)
    version.write("outcomes", outcomes)
    copies = version.write("copies", copies)
    version.change(LAYERS, shifted_layers(layers, copies).unionByName(copied_layers(layers, copies)))
    write_copies(version, root, copies)
    version.finish(root)
    return report


def copy_layers_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    version, layers = NewVersion(spark, "copy_layers", out), read_table(spark, root, LAYERS)
    result, copies, outcomes = copy_layers(read_edits(spark, root), read_table(spark, root, DOCS), layers)
    version.write("outcomes", outcomes)
    copies = version.write("copies", copies)
    version.change(LAYERS, shifted_layers(layers, copies).unionByName(copied_layers(layers, copies)))
    write_copies(version, root, copies)
    report = version.write("report", result)
    version.finish(root)
    return report


# Sequential replay -------------------------------------------------------------

def replay_move_edits(edits: DataFrame, layers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay each document's move edits in edit_seq order (ties: edit_id),
    each on the order left by the previous one.

    Returns (doc_id, layer_key, old_idx, new_idx, applied) for documents with
    move edits, and outcomes (edit_id, doc_id, ok, reason).
    """
    done, _ = materialize(replay(edits_of(edits, *MOVES), layers), "replay-moves")
    outcomes = done.filter(F.col("ok").isNotNull()).select("edit_id", "doc_id", "ok", "reason")
    applied = outcomes.groupBy("doc_id").agg(F.count_if("ok").alias("applied"))
    return done.filter(F.col("ok").isNull()).join(applied, "doc_id").select(
        "doc_id", "layer_key", "old_idx", "new_idx", "applied"), outcomes


def replay_move_edits_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _reorder(spark, root, out, replay_move_edits)
