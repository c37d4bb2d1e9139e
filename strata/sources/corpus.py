"""The corpus tables and how to read and write them.

Every table is Parquet and keyed by ``doc_id``.  Readers return lazy
DataFrames so that Catalyst prunes columns and pushes filters into the scan.

A job that edits a corpus writes a version: only the rows that changed, and the
folder of the corpus that holds all others.  Reading a version merges both, so
its size grows with the edits and not with the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, file_system

# Corpus tables as ingest leaves them, plus the request tables jobs consume.
DOCS = "image_docs"
LAYERS = "doc_layers"
PLANES = "layer_planes"
TEXTS = "layer_texts"
BLOCKS = "layer_blocks"
RESOURCES = "doc_resources"
COMPS = "layer_comps"
REFS = "asset_refs"
EDITS = "layer_edits"
GEOMETRY_EDITS = "text_geometry_edits"
FILES = "doc_files"
CATALOG = "asset_catalog"
LEAVES = "descriptor_leaves"

CORPUS_TABLES = (DOCS, LAYERS, PLANES, TEXTS, BLOCKS, RESOURCES, COMPS)

# What tells the rows of a table apart.
LAYER_KEY = ["doc_id", "layer_key"]
ROW_KEYS = {DOCS: ["doc_id"], LAYERS: LAYER_KEY, PLANES: [*LAYER_KEY, "channel_id"], TEXTS: LAYER_KEY,
            BLOCKS: [*LAYER_KEY, "block_seq"], CATALOG: ["doc_id", "dir", "leaf"], REFS: ["ref_id"]}

ABOUT = "about.json"     # file beside the tables: the ``base`` of a version, the ``buckets`` of co-located tables
CHANGES = "changes"      # folder of a version's changed rows


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a folder or a ``.parquet`` file)."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def _exists(spark: SparkSession, path: str) -> bool:
    store, found = file_system(spark, path)
    return store.exists(found)


def _about(spark: SparkSession, root: str) -> dict | None:
    store, path = file_system(spark, os.path.join(root, ABOUT))
    if not store.exists(path):
        return None
    stream = store.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _find(spark: SparkSession, root: str, name: str) -> str | None:
    paths = (os.path.join(root, f"{name}.parquet"), os.path.join(root, name))
    return next((path for path in paths if _exists(spark, path)), None)


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds the table, or is a version of a corpus that does."""
    if _find(spark, root, name):
        return True
    about = _about(spark, root)
    return about is not None and about["base"] is not None and has_table(spark, about["base"], name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus, or corpus version, in the folder ``root``."""
    path = _find(spark, root, name)
    if path and path.endswith(".parquet"):
        return spark.read.parquet(path)
    about = _about(spark, root)
    if path and about is not None and about["buckets"] and name in BUCKETED:
        return _bucketed(spark, path, about["buckets"])
    if path or about is None or about["base"] is None:
        return spark.read.parquet(path or table_path(root, name))
    return _merged(spark, root, about["base"], name)


def changed_rows(spark: SparkSession, root: str, name: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows that a version brings to a table, and keys of those it drops."""
    folder = os.path.join(root, CHANGES, name)
    rows, gone = (spark.read.parquet(path) if _exists(spark, path) else None
                  for path in (os.path.join(folder, "rows"), os.path.join(folder, "gone")))
    return rows, gone


def _merged(spark: SparkSession, root: str, base: str, name: str) -> DataFrame:
    table = read_table(spark, base, name)
    rows, gone = changed_rows(spark, root, name)
    # Both are small next to the table, or else the planner, which knows their size, does not broadcast them.
    if gone is not None:
        table = table.join(gone, gone.columns, "left_anti")
    if rows is not None:
        table = table.join(rows.select(*ROW_KEYS[name]), ROW_KEYS[name], "left_anti")
        if "digest" in rows.columns:
            rows = rows.join(spark.read.parquet(os.path.join(root, CHANGES, name, "pixels")), "digest").drop("digest")
        table = table.unionByName(rows, allowMissingColumns=True)
    return table


def read_edits(spark: SparkSession, root: str) -> DataFrame:
    """The edit log as stored.  Editors pick their actions first and then drop
    resent rows, so that other edits and their pixels are never shuffled."""
    return read_table(spark, root, EDITS)


def unique_edits(edits: DataFrame) -> DataFrame:
    """Edits without resent rows (rows sharing an edit_id are copies)."""
    return edits.dropDuplicates(["edit_id"])


class Corpus:
    """A bundle of corpus tables.  Missing tables are read lazily from ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.root = root
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name} is not part of this corpus")
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Corpus":
        """A new corpus sharing this one's tables except those given."""
        merged = dict(self._tables)
        merged.update(tables)
        return Corpus(self.spark, self.root, **merged)

    @property
    def docs(self) -> DataFrame:
        return self.table(DOCS)

    @property
    def layers(self) -> DataFrame:
        return self.table(LAYERS)

    @property
    def planes(self) -> DataFrame:
        return self.table(PLANES)

    @property
    def texts(self) -> DataFrame:
        return self.table(TEXTS)

    @property
    def blocks(self) -> DataFrame:
        return self.table(BLOCKS)

    @property
    def resources(self) -> DataFrame:
        return self.table(RESOURCES)

    @property
    def comps(self) -> DataFrame:
        return self.table(COMPS)

    def write(self, out: str) -> None:
        """Write every table as Parquet to a new folder, clustered by doc_id for lookups."""
        for name in CORPUS_TABLES if self.root else tuple(self._tables):
            keyed(self.table(name)).write.parquet(os.path.join(out, name))


def keyed(df: DataFrame) -> DataFrame:
    """``df`` range-partitioned and sorted by doc_id.

    Each file written from it covers a narrow key range, so Parquet min/max
    statistics let a lookup by doc_id skip most files and row groups.
    """
    return df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")


def outdated(spark: SparkSession, root: str, name: str, source: str, keys: list[str]) -> DataFrame | None:
    """Of a stored table ``name`` that derives from ``source``: the keys whose source
    rows changed in later versions.  None if no such table is stored, or none of
    its rows can be relied on."""
    found = spark.createDataFrame([], read_table(spark, root, source).select(*keys).schema)
    while not _find(spark, root, name) and changed_rows(spark, root, name) == (None, None):
        about = _about(spark, root)
        if about is None or about["base"] is None or _find(spark, root, source):
            return None
        for rows in changed_rows(spark, root, source):
            found = found if rows is None else found.union(rows.select(*keys))
        root = about["base"]
    return found.distinct()


def derived_table(spark: SparkSession, root: str, name: str, source: str, keys: list[str],
                  derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``derive`` makes of the table ``source``.  If it was stored once, only what
    belongs to rows that changed since is derived anew."""
    changed, table = outdated(spark, root, name, source, keys), read_table(spark, root, source)
    if changed is None:
        return derive(table)
    new = derive(table.join(changed, keys, "left_semi"))
    return read_table(spark, root, name).select(*new.columns).join(changed, keys, "left_anti").unionByName(new)


class NewVersion:
    """A folder that takes what a job writes: the tables that it changed, and
    its reports.  Without ``out`` it is a new one in shared storage."""

    def __init__(self, spark: SparkSession, label: str, out: str | None = None):
        self.spark = spark
        self.folder = out or f"{checkpoint_dir(spark)}/corpora/{label}-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as stored.  Tables for lookups are
        clustered by document, but for those that carry bytes: that would
        shuffle all of them."""
        path = os.path.join(self.folder, name)
        (keyed(df) if name in (DOCS, LAYERS, TEXTS, CATALOG) else df).write.parquet(path)
        return self.spark.read.parquet(path)

    def change(self, name: str, rows: DataFrame | None = None, gone: DataFrame | None = None,
               pixels: DataFrame | None = None) -> None:
        """Write what changes in a table: ``rows`` take the place of those with
        their keys, and rows with the keys ``gone`` go.

        Pixels are stored once, however many planes show them.  Planes come
        with their ``data``, or with its ``digest`` and the ``pixels`` of each."""
        folder = os.path.join(self.folder, CHANGES, name)
        if rows is not None and name == PLANES:
            if pixels is None:
                rows = with_digest(rows)
                rows, pixels = rows.drop("data"), rows
            pixels.select("digest", "data").dropDuplicates(["digest"]).write.parquet(os.path.join(folder, "pixels"))
        for part, df in (("rows", rows), ("gone", gone)):
            if df is not None:
                df.write.parquet(os.path.join(folder, part))

    def finish(self, base: str) -> None:
        """Name the corpus that holds all unchanged rows.  Until then the
        version cannot be read, so that none is taken for whole that a failed
        job left."""
        write_about(self.spark, self.folder, base=base)


def write_about(spark: SparkSession, folder: str, base: str | None = None, buckets: int | None = None) -> None:
    store, path = file_system(spark, os.path.join(folder, ABOUT))
    stream = store.create(path, False)
    try:
        stream.write(json.dumps({"base": base, "buckets": buckets}).encode())
    finally:
        stream.close()


def with_digest(planes: DataFrame) -> DataFrame:
    return planes.withColumn("digest", F.sha2("data", 256))


# Co-located tables -----------------------------------------------------------

BUCKETED = (LAYERS, PLANES, TEXTS, BLOCKS)


def colocate(corpus: Corpus, out: str, buckets: int | None = None) -> None:
    """Write the corpus so that a layer's record, planes, text and blocks lie in
    buckets of one number.  Jobs that bring them together then read them side by
    side and shuffle no bytes.

    Buckets are dealt by layer and not by document: one document may hold a
    large share of all layers.  A task reads one bucket, so choose as many as
    make them fit into a task's memory; by default, as many as Spark shuffles to."""
    spark = corpus.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in CORPUS_TABLES:
        table, path = corpus.table(name), os.path.join(out, name)
        if name not in BUCKETED:
            keyed(table).write.parquet(path)
            continue
        # One shuffle, one file for each bucket.  Only named tables can have buckets; the name goes again, the files stay.
        entry = _entry(path)
        table.repartition(buckets, *LAYER_KEY).write.bucketBy(buckets, *LAYER_KEY).sortBy(*LAYER_KEY).option(
            "path", path).saveAsTable(entry)
        spark.sql(f"DROP TABLE {entry}")
    write_about(spark, out, buckets=buckets)


def _entry(path: str) -> str:
    return f"strata_{hashlib.sha1(path.encode()).hexdigest()}"


def _bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    entry, keys = _entry(path), ", ".join(LAYER_KEY)
    if not spark.catalog.tableExists(entry):
        columns = spark.read.parquet(path)._jdf.schema().toDDL()
        spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(entry)


def colocate_corpus_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the corpus with co-located tables, and returns how many layers and
    planes each bucket holds, so that uneven ones show."""
    version = NewVersion(spark, "colocated", out)
    colocate(Corpus(spark, root), version.folder)
    counts = [read_table(spark, version.folder, name).groupBy(F.spark_partition_id().alias("bucket")).agg(
        F.count(F.lit(1)).alias(name)) for name in (LAYERS, PLANES)]
    return counts[0].join(counts[1], "bucket", "full")
