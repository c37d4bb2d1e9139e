"""Virtual file system of a corpus: asset catalog, listings and checks.

Every normal layer of a balanced document is exposed as
``<dir><leaf>.bmp``: dir is 'root/' plus the enclosing folders' path forms,
leaf the layer's own path form.  Two layers with one path collide and the
lowest layer index wins.  Layers are also reachable as ``id/<layer_id>.bmp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import FOLDER, NORMAL, display_name, height, width
from strata.plans import hierarchy
from strata.plans.scan import DEFAULT_BLOCK_SIZE, blocked_scan
from strata.sources.corpus import CATALOG, LAYERS, NewVersion, derived_table, outdated, read_table

_LAYER_COLS = ["doc_id", "layer_idx", "layer_type", "layer_id", "name_unicode", "name_legacy",
               "top", "left", "bottom", "right"]


def catalog_keys(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every normal layer of a balanced document with its (dir, leaf) key."""
    paths = hierarchy.layer_paths(layers, block_size, carry=("layer_id", "top", "left", "bottom", "right",
                                                            "name_unicode", "name_legacy"), only_type=NORMAL)
    return paths.select("doc_id", "dir", "leaf", "layer_idx", "layer_id",
                        width().alias("width"), height().alias("height"), display_name().alias("name"))


def asset_catalog(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per (doc_id, dir, leaf): the winning (lowest-index) layer and
    how many other layers the path hides (``shadowed``)."""
    keys = catalog_keys(layers, block_size)
    # partial aggregation: a document with many layers is spread over many keys
    agg = keys.groupBy("doc_id", "dir", "leaf").agg(
        F.min(F.struct("layer_idx", "layer_id", "width", "height")).alias("w"),
        (F.count(F.lit(1)) - 1).alias("shadowed"))
    return agg.select("doc_id", "dir", "leaf", "w.layer_idx", "w.layer_id", "w.width", "w.height",
                      "shadowed")


def name_collisions(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Normal layers hidden from the virtual file system by a lower-index
    layer with the same path, with the winner's index."""
    keys = catalog_keys(layers, block_size)
    winners = keys.groupBy("doc_id", "dir", "leaf").agg(F.min("layer_idx").alias("winner_idx"))
    return (keys.join(winners, ["doc_id", "dir", "leaf"])
            .filter(F.col("layer_idx") != F.col("winner_idx"))
            .select("doc_id", "layer_idx", "dir", "leaf", "winner_idx", "name"))


def id_winners(layers: DataFrame) -> DataFrame:
    """The lowest-index normal layer per (doc_id, layer_id), any balance."""
    return (layers.filter(F.col("layer_type") == NORMAL)
            .groupBy("doc_id", "layer_id").agg(F.min("layer_idx").alias("layer_idx")))


def list_directories(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Sorted ``name.bmp`` entries per catalog directory, plus each document's
    ``id/`` listing in numeric id order."""
    cat = asset_catalog(layers, block_size)
    # entries sort by UTF-16 code units: compare the UTF-16BE bytes
    by_dir = cat.groupBy("doc_id", "dir").agg(
        F.transform(
            F.array_sort(F.transform(F.collect_set("leaf"),
                                     lambda x: F.struct(F.encode(x, "UTF-16BE").alias("k"),
                                                        x.alias("v")))),
            lambda s: F.concat(s["v"], F.lit(".bmp"))).alias("entries"))
    ids = (layers.filter(F.col("layer_type") == NORMAL).select("doc_id", "layer_id").distinct()
           .groupBy("doc_id").agg(
               F.transform(F.array_sort(F.collect_list("layer_id")),
                           lambda x: F.concat(x.cast("string"), F.lit(".bmp"))).alias("entries"))
           .select("doc_id", F.lit("id/").alias("dir"), "entries"))
    return by_dir.unionByName(ids)


def unreachable_assets(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Catalog entries whose leaf holds a '.', which no path reference can
    open; ``id_reachable`` tells whether ``id/N.bmp`` still reaches them."""
    cat = asset_catalog(layers, block_size).filter(F.col("leaf").contains("."))
    ids = id_winners(layers.select("doc_id", "layer_idx", "layer_type", "layer_id"))
    return (cat.join(ids.withColumnRenamed("layer_idx", "_id_idx"), ["doc_id", "layer_id"], "left")
            .select("doc_id", "dir", "leaf", "layer_idx", "layer_id",
                    ((F.col("layer_id") >= 0) & (F.col("_id_idx") == F.col("layer_idx")))
                    .alias("id_reachable")))


def empty_folders(layers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Folders of balanced documents with no normal layer at any depth."""
    tree = hierarchy.balanced_layers(
        layers.select("doc_id", "layer_idx", "layer_type", "name_unicode", "name_legacy"), block_size)
    starts = hierarchy.folder_starts(tree, block_size)
    # running count of normal layers; a folder holds C(folder) - C(start)
    counted = blocked_scan(
        tree.select("doc_id", "layer_idx", "layer_type", "name_unicode", "name_legacy",
                    (F.col("layer_type") == NORMAL).cast("int").alias("_normal")),
        ["doc_id"], "layer_idx", {"_c": ("sum", "_normal")}, block_size=block_size)
    at_start = counted.select("doc_id", F.col("layer_idx").alias("start"), F.col("_c").alias("_c0"))
    folders = (counted.filter(F.col("layer_type") == FOLDER)
               .join(starts, ["doc_id", "layer_idx"])
               .join(at_start, ["doc_id", "start"]))
    return (folders.filter(F.col("_c") - F.col("_c0") == 0)
            .select("doc_id", "layer_idx", display_name().alias("name"),
                    (F.col("layer_idx") - F.col("start") - 1).cast("int").alias("descendants")))


def assign_layer_ids(layers: DataFrame, base_id: int = 0,
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """New consecutive ids for layers whose id is -1, above the larger of
    ``base_id`` and the document's largest id.  One row per such layer."""
    layers = layers.select("doc_id", "layer_idx", "layer_id")
    top = layers.groupBy("doc_id").agg(
        F.greatest(F.lit(base_id), F.max("layer_id")).alias("_m"),
        F.count(F.when(F.col("layer_id") == -1, 1)).alias("assigned"))
    unset = layers.filter(F.col("layer_id") == -1).withColumn("_one", F.lit(1))
    ranked = blocked_scan(unset, ["doc_id"], "layer_idx", {"_rank": ("sum", "_one")},
                          block_size=block_size)
    return (ranked.join(top, "doc_id")
            .select("doc_id", "layer_idx", (F.col("_m") + F.col("_rank")).cast("int").alias("new_layer_id"),
                    "assigned"))


def apply_layer_ids(layers: DataFrame, assigned: DataFrame) -> DataFrame:
    """The layers table with ids from ``assign_layer_ids`` filled in."""
    return (layers.join(assigned.select("doc_id", "layer_idx", "new_layer_id"),
                        ["doc_id", "layer_idx"], "left")
            .withColumn("layer_id", F.coalesce("new_layer_id", "layer_id"))
            .drop("new_layer_id").select(*layers.columns))


# Jobs over a corpus folder ---------------------------------------------------

def asset_catalog_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the catalog and returns it as stored.

    The first one is whole, clustered by document, so that a lookup of one
    document reads few files.  A corpus version that builds on one with a catalog
    gets new entries for the documents that changed, and keeps all others."""
    version, layers = NewVersion(spark, CATALOG, out), read_table(spark, root, LAYERS)
    changed = outdated(spark, root, CATALOG, LAYERS, ["doc_id"])
    if changed is None:
        version.write(CATALOG, asset_catalog(layers))
    else:
        changed = version.write("changed_documents", changed)
        version.change(CATALOG, asset_catalog(layers.join(changed, "doc_id", "left_semi")), gone=changed)
    version.finish(root)
    return read_table(spark, version.folder, CATALOG)


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of the corpus, from the stored one as far as that holds."""
    return derived_table(spark, root, CATALOG, LAYERS, ["doc_id"], asset_catalog)


def name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return name_collisions(read_table(spark, root, LAYERS))


def list_directories_job(spark: SparkSession, root: str) -> DataFrame:
    return list_directories(read_table(spark, root, LAYERS))


def unreachable_assets_job(spark: SparkSession, root: str) -> DataFrame:
    return unreachable_assets(read_table(spark, root, LAYERS))


def empty_folders_job(spark: SparkSession, root: str) -> DataFrame:
    return empty_folders(read_table(spark, root, LAYERS))


def assign_layer_ids_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a version of the corpus with the new ids and returns these."""
    version, layers = NewVersion(spark, "assign_layer_ids", out), read_table(spark, root, LAYERS)
    report = version.write("report", assign_layer_ids(layers))
    version.change(LAYERS, apply_layer_ids(layers.join(report, ["doc_id", "layer_idx"], "left_semi"), report))
    version.finish(root)
    return report


def group_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.group_spans(read_table(spark, root, LAYERS))


def layer_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.layer_hierarchy(read_table(spark, root, LAYERS))


def layer_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.layer_paths(read_table(spark, root, LAYERS))
