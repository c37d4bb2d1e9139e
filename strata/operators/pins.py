"""Pin references: scripts that name a layer by its path name it by its id
instead, so that later renames and moves cannot break them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.catalog import apply_layer_ids, assign_layer_ids, current_catalog
from strata.operators.references import SCHEME, layer_ids, parse_uris, resolve_path_uris
from strata.sources.corpus import DOCS, LAYERS, REFS, NewVersion, read_table


def pin_references(refs: DataFrame, docs: DataFrame, layers: DataFrame, catalog: DataFrame) -> DataFrame:
    """ref_id, source_file, uri and new_uri of every live reference by path.

    Documents may share a name, so a reference can reach several layers.  Its
    ``new_uri`` reaches exactly the same ones; it is null if no id does that."""
    names = docs.select("doc_id", "doc_name")
    ids = layer_ids(layers).filter(F.col("layer_id") >= 0).join(names, "doc_id")
    reach = ids.groupBy("doc_name", "layer_id").agg(F.count(F.lit(1)).alias("_reached"))
    # a target without a row here is hidden by a lower layer of the same id
    targets = resolve_path_uris(refs, docs, catalog).select("uri", "doc_id", "layer_idx") \
        .join(ids.select("doc_id", "layer_idx", "layer_id"), ["doc_id", "layer_idx"], "left")
    wanted = targets.groupBy("uri").agg(
        F.count(F.lit(1)).alias("_targets"), F.count("layer_id").alias("_open"), F.min("layer_id").alias("layer_id"),
        F.max("layer_id").alias("_last")).join(parse_uris(refs).select("uri", "doc_name"), "uri") \
        .join(reach, ["doc_name", "layer_id"], "left")
    same = (F.col("_open") == F.col("_targets")) & (F.col("layer_id") == F.col("_last")) & \
        (F.col("_reached") == F.col("_targets"))
    new = F.when(same, F.concat(F.lit(SCHEME), "doc_name", F.lit("/id/"), F.col("layer_id").cast("string"), F.lit(".bmp")))
    return refs.select("ref_id", "source_file", "uri").join(wanted.select("uri", new.alias("new_uri")), "uri") \
        .select("ref_id", "source_file", "uri", "new_uri")


def pin_references_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a version of the corpus with ids for all layers and the new
    references, lists those ``unpinned``, and returns all references by path."""
    version, layers = NewVersion(spark, "pin_references", out), read_table(spark, root, LAYERS)
    refs, docs = read_table(spark, root, REFS), read_table(spark, root, DOCS)
    assigned = version.write("assigned", assign_layer_ids(layers))
    version.change(LAYERS, apply_layer_ids(layers.join(assigned, ["doc_id", "layer_idx"], "left_semi"), assigned))
    # new ids change no path
    pinned = version.write("report", pin_references(refs, docs, apply_layer_ids(layers, assigned), current_catalog(spark, root)))
    version.write("unpinned", pinned.filter(F.col("new_uri").isNull()).drop("new_uri"))
    new = pinned.filter(F.col("new_uri").isNotNull()).select("ref_id", "new_uri")
    version.change(REFS, refs.join(new, "ref_id").withColumn("uri", F.col("new_uri")).select(*refs.columns))
    version.finish(root)
    return pinned
