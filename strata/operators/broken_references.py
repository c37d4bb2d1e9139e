"""Which script references an edit log would break, before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.apply import STRUCTURAL, structural_requests
from strata.operators.edits import edits_of
from strata.operators.references import check_references
from strata.operators.replay import LABELS, replay
from strata.session import materialize
from strata.sources.corpus import DOCS, LAYERS, REFS, read_edits, read_table

_LAYER = ("doc_id", "layer_key", "layer_idx", "layer_type", "layer_id", "name_unicode", "name_legacy", "top", "left",
          "bottom", "right")


def edited_labels(edits: DataFrame, docs: DataFrame, layers: DataFrame) -> DataFrame:
    """Order, names and ids of the edited documents' layers after all edits,
    each applied to what the previous one left.  Rectangles are those of the
    layers as given: no reference depends on them."""
    e = edits_of(edits, *STRUCTURAL, *LABELS)
    done = replay(structural_requests(e, docs, layers, *LABELS), layers).filter(F.col("ok").isNull())
    origin = layers.select(F.col("doc_id").alias("_doc"), F.col("layer_key").alias("_key"),
                           *[F.col(c).alias(f"_{c}") for c in _LAYER[5:]])
    added = e.filter(F.col("action") == "add_layer").select("edit_id", F.col("name").alias("_added"))
    j = done.withColumns({"_doc": F.coalesce("src_doc_id", "doc_id"), "_key": F.coalesce("src_key", "layer_key")}) \
        .join(origin, ["_doc", "_key"], "left").join(added, "edit_id", "left")
    return j.select("doc_id", "layer_key", F.col("new_idx").alias("layer_idx"), "layer_type", "layer_id",
                    *[F.coalesce("name", "_added", f"_{c}").alias(c) for c in ("name_unicode", "name_legacy")],
                    *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in _LAYER[7:]])


def references_broken_by_edits(refs: DataFrame, docs: DataFrame, layers: DataFrame, edits: DataFrame) -> DataFrame:
    """Live references that lose their layer in an edited document (outcome
    'broken') or reach another one afterwards ('retargeted').  Layers that were
    only moved or renamed are still the same; a copy is another layer."""
    after, _ = materialize(edited_labels(edits, docs, layers), "edited-labels")
    touched = edits_of(edits, *STRUCTURAL, *LABELS).select("doc_id").distinct()
    docs, before = (t.join(touched, "doc_id", "left_semi") for t in (docs, layers.select(*_LAYER)))

    def targets(of: DataFrame, side: str) -> DataFrame:
        live = check_references(refs, docs, of).filter(F.col("status") == "live")
        return live.join(of.select("doc_id", "layer_idx", "layer_key"), ["doc_id", "layer_idx"]).select(
            "ref_id", "doc_id", F.col("layer_idx").alias(f"{side}_layer_idx"), F.col("layer_key").alias(f"_{side}"))

    j = targets(before, "old").join(targets(after, "new"), ["ref_id", "doc_id"], "left")
    return j.filter(~F.col("_old").eqNullSafe(F.col("_new"))).join(refs.select("ref_id", "uri", "source_file"), "ref_id") \
        .select("ref_id", "doc_id", "uri", "source_file",
                F.when(F.col("_new").isNull(), "broken").otherwise("retargeted").alias("outcome"),
                "old_layer_idx", "new_layer_idx")


def references_broken_by_edits_job(spark: SparkSession, root: str) -> DataFrame:
    return references_broken_by_edits(*(read_table(spark, root, t) for t in (REFS, DOCS, LAYERS)),
                                      read_edits(spark, root))
