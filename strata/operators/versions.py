"""Versions of one document: what each changes in the images that scripts use."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import pixels
from strata.operators.catalog import current_catalog
from strata.plans import hierarchy
from strata.sources.corpus import DOCS, LAYER_KEY, LAYERS, PLANES, read_table


@F.pandas_udf(T.BinaryType())
def _samples_digest(compression: pd.Series, data: pd.Series, w: pd.Series, h: pd.Series, depth: pd.Series) -> pd.Series:
    """Digest of a plane's samples, however they are compressed; null if the plane is damaged."""
    def digest(plane, bits):
        if not pixels.plane_soundness(*plane, bits)[1]:
            return None
        return hashlib.sha256(pixels.decode_plane(*plane, bits) if plane[1] else b"").digest()
    return pd.Series([digest(plane, bits) for *plane, bits in zip(compression, data, w, h, depth)], dtype=object)


def successive_versions(docs: DataFrame, layers: DataFrame) -> DataFrame:
    """doc_id of each version and old_doc_id, the one just before it under the same
    name.  Documents with unbalanced folders are no versions."""
    broken = hierarchy.nesting(layers).filter(~F.col("balanced")).select("doc_id").distinct()
    # a window over headers: even the documents of a very common name are few narrow rows
    before = F.lag("doc_id").over(Window.partitionBy("doc_name").orderBy("modified_at", "doc_id"))
    return docs.select("doc_id", "doc_name", "modified_at").join(broken, "doc_id", "left_anti") \
        .select("doc_id", before.alias("old_doc_id")).filter(F.col("old_doc_id").isNotNull())


def image_contents(images: DataFrame, planes: DataFrame) -> DataFrame:
    """``images`` (doc_id, layer_key, depth and more) with their ``content``: each
    channel and a digest of its samples, which is null for damaged planes."""
    each = planes.join(images.select(*LAYER_KEY, "depth"), LAYER_KEY).select(*LAYER_KEY, F.struct(
        "channel_id", _samples_digest("compression", "data", "width", "height", "depth").alias("digest")).alias("_channel"))
    content = each.groupBy(*LAYER_KEY).agg(F.array_sort(F.collect_set("_channel")).alias("content"))
    return images.join(content, LAYER_KEY, "left")


def version_changes(docs: DataFrame, layers: DataFrame, planes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assets that a version adds, removes or alters, against the one before.

    Altered ones have ``moved``, ``resized`` and ``repainted``.  Other compression of the
    same samples changes nothing; an image with a damaged plane always counts as repainted."""
    pairs = successive_versions(docs, layers)
    # each document plays a part in its own comparison, and as the older one in the next
    parts = pairs.select(F.col("doc_id").alias("version"), "old_doc_id", F.explode(F.array(
        F.struct("doc_id", F.lit(True).alias("newer")),
        F.struct(F.col("old_doc_id").alias("doc_id"), F.lit(False).alias("newer")))).alias("p")).select(
        "version", "old_doc_id", "p.*")
    images = catalog.select("doc_id", "dir", "leaf", "layer_idx", "width", "height") \
        .join(parts.select("doc_id").distinct(), "doc_id") \
        .join(layers.select("doc_id", "layer_idx", "layer_key", "left", "top"), ["doc_id", "layer_idx"]) \
        .join(docs.select("doc_id", "depth"), "doc_id")
    facts = F.struct("left", "top", "width", "height", "content")
    sides = image_contents(images, planes).join(parts, "doc_id").groupBy("version", "old_doc_id", "dir", "leaf").agg(*[
        F.first(F.when(F.col("newer") == newer, facts), ignorenulls=True).alias(side)
        for side, newer in (("old", False), ("new", True))])

    def differs(*names: str):
        return ~F.struct(*[f"old.{n}" for n in names]).eqNullSafe(F.struct(*[f"new.{n}" for n in names]))

    damaged = F.exists(F.coalesce("new.content", F.array().cast(sides.schema["new"].dataType["content"].dataType)),
                       lambda c: c["digest"].isNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("altered")
    altered = {"moved": differs("left", "top"), "resized": differs("width", "height"), "repainted": differs("content") | damaged}
    return sides.select(F.col("version").alias("doc_id"), "dir", "leaf", "old_doc_id", change.alias("change"), *[
        F.when(change == "altered", test).alias(name) for name, test in altered.items()]).filter(
        (F.col("change") != "altered") | F.col("moved") | F.col("resized") | F.col("repainted"))


def version_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return version_changes(*(read_table(spark, root, t) for t in (DOCS, LAYERS, PLANES)), current_catalog(spark, root))
