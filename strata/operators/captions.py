"""Unify captions: text layers with the same wording get the same styling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utf16_units
from strata.operators.text import text_layers
from strata.sources.corpus import LAYERS, TEXTS, NewVersion, read_table

LOOK = ("length", "font", "size_px", "color", "tracking", "kerning", "bold", "italic", "underline")


def unify_captions(texts: DataFrame, layers: DataFrame) -> DataFrame:
    """Rows of the texts table for all layers that take over another look, and
    their ``layer_idx``.

    Layers whose bodies are identical take the run list that most of them have, of
    several the one on the layer with the lowest (doc_id, layer_idx).  Only a run
    list without gaps that covers the body can win."""
    look = F.transform("runs", lambda r: F.struct(*[r[c].alias(c) for c in LOOK]))
    t = text_layers(texts, layers).withColumns({"_body": F.sha2(F.encode("text", "UTF-8"), 256), "_look": look})
    whole = F.forall("_look", lambda r: r["length"] > 0) & ~F.exists("_look", lambda r: F.greatest(
        *[r[c].isNull() for c in LOOK]))
    covers = F.aggregate("_look", F.lit(0), lambda n, r: n + r["length"]) == utf16_units(F.col("text"))
    # counted by look first, as one wording may be on a large share of all layers
    looks = t.filter(F.coalesce(whole & covers, F.lit(False))).groupBy("_body", "_look").agg(
        F.count(F.lit(1)).alias("_uses"), F.min(F.struct("doc_id", "layer_idx", "runs")).alias("_first"))
    winner = looks.groupBy("_body").agg(F.min(F.struct(
        (-F.col("_uses")).alias("uses"), F.col("_first.doc_id").alias("doc_id"), F.col("_first.layer_idx").alias("layer_idx"),
        F.col("_look").alias("look"), F.col("_first.runs").alias("runs"))).alias("_best"))
    changed = t.join(winner, "_body").filter(~F.col("_look").eqNullSafe(F.col("_best.look")))
    return changed.withColumns({"runs": F.col("_best.runs"), "fonts": F.array_union("fonts", F.col("_best.runs.font"))}) \
        .select(*texts.columns, "layer_idx")


def unify_captions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a version of the corpus with the new run lists, which mark their text
    blocks as ``dirty``, and returns one row per run of each changed layer."""
    version, texts = NewVersion(spark, "unify_captions", out), read_table(spark, root, TEXTS)
    changed = version.write("changed", unify_captions(texts, read_table(spark, root, LAYERS)))
    version.change(TEXTS, changed.select(*texts.columns).withColumn("dirty", F.lit(True)))
    version.finish(root)
    return changed.select("doc_id", "layer_idx", F.posexplode("runs").alias("run_pos", "r")).select(
        "doc_id", "layer_idx", "run_pos", *[f"r.{c}" for c in LOOK])
