"""Streaming jobs over arriving edits, references and files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import blend
from strata.functions.columns import bit_set
from strata.operators import references
from strata.operators.catalog import current_catalog, id_winners
from strata.operators.edits import clamp_byte
from strata.session import file_system, materialize
from strata.sources import files
from strata.sources.corpus import DOCS, EDITS, FILES, LAYERS, REFS, read_table
from strata.streaming.tables import (VersionedTable, read_batches, stream_root, table_stream,
                                     write_batch_partition)

PROPERTY_ACTIONS = {"rename": "name", "set_opacity": "opacity", "set_fill_opacity": "fill_opacity",
                    "set_clipping": "clipping", "set_visible": "visible", "set_blend_mode": "blend"}

STATE_KEY = ["doc_id", "layer_idx", "field"]


def property_values(edits: DataFrame) -> DataFrame:
    """Edit rows as (doc_id, layer_idx, field, edit_seq, received_at, edit_id,
    value) with the value as text; rows without a value are dropped."""
    a = F.col("action")
    field = F.element_at(F.create_map(*[F.lit(x) for kv in PROPERTY_ACTIONS.items() for x in kv]), a)
    value = (F.when(a == "rename", F.col("name"))
             .when(a.isin("set_opacity", "set_fill_opacity"), F.col("opacity").cast("string"))
             .when(a == "set_clipping", F.col("clipping").cast("string"))
             .when(a == "set_visible", F.when(F.col("visible"), "true").when(~F.col("visible"), "false"))
             .when(a == "set_blend_mode", F.coalesce(F.col("blend_id").cast("string"), F.col("blend_key"))))
    return edits.select("doc_id", "layer_idx", field.alias("field"), "edit_seq", "received_at", "edit_id",
                        value.alias("value")).filter(F.col("field").isNotNull() & F.col("value").isNotNull())


def merge_latest(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert: per key keep the value with the highest (edit_seq,
    received_at, edit_id).  The maximum ignores repeats and arrival order."""
    both = updates if state is None else state.unionByName(updates)
    return both.groupBy(*STATE_KEY).agg(F.max(F.struct("edit_seq", "received_at", "edit_id", "value")).alias("w")) \
        .select(*STATE_KEY, "w.edit_seq", "w.received_at", "w.edit_id", "w.value")


def run_latest_property_edits(edit_stream: DataFrame, state_path: str, checkpoint: str) -> None:
    """Fold arriving edits into the state table at ``state_path``."""
    spark = edit_stream.sparkSession
    table = VersionedTable(spark, state_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(table.latest(before=batch_id), property_values(batch))
        table.write(merged, batch_id)

    q = (edit_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_property_edits(spark: SparkSession, root: str) -> DataFrame:
    """Latest pending value of each layer property from the edit stream."""
    base = stream_root(spark, "latest_property_edits", root)
    state = os.path.join(base, "state")
    run_latest_property_edits(table_stream(spark, root, EDITS), state, os.path.join(base, "checkpoint"))
    latest = VersionedTable(spark, state).latest()
    if latest is None:
        return spark.createDataFrame([], "doc_id bigint, layer_idx int, field string, edit_seq bigint, value string")
    return latest.select("doc_id", "layer_idx", "field", "edit_seq", "value")


def apply_edit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current values of edited layers: the corpus layers with the latest
    streamed property edits applied (a late edit with a lower edit_seq never
    overrides a newer one).  One row per edited existing layer."""
    state = latest_property_edits(spark, root)
    wide = state.groupBy("doc_id", "layer_idx").pivot(
        "field", ["name", "opacity", "fill_opacity", "clipping", "visible", "blend"]).agg(F.first("value"))
    wide = wide.select("doc_id", "layer_idx", *[F.col(c).alias(f"_e_{c}") for c in wide.columns[2:]])
    j = read_table(spark, root, LAYERS).join(wide, ["doc_id", "layer_idx"])

    def clamp(edited: str, old: str):
        return F.coalesce(clamp_byte(F.col(edited).try_cast("int")), F.col(old))

    clip = F.col("_e_clipping").try_cast("int")
    blend_id = F.col("_e_blend").try_cast("int")
    # Keys have four characters and ids at most two, so '1234' is a key.
    key = F.when(F.length("_e_blend") == 4, F.col("_e_blend")) \
        .when(blend_id.isNotNull(), blend.mode_key(blend_id)).otherwise(F.col("blend_key"))
    return j.select(
        "doc_id", "layer_idx", "layer_key",
        F.coalesce("_e_name", F.coalesce(F.nullif("name_unicode", F.lit("")), "name_legacy")).alias("name"),
        clamp("_e_opacity", "opacity").alias("opacity"), clamp("_e_fill_opacity", "fill_opacity").alias("fill_opacity"),
        F.coalesce(F.when(clip != 0, 1).when(clip == 0, 0), F.col("clipping")).alias("clipping"),
        F.coalesce(F.col("_e_visible") == "true", ~bit_set("flags", 1)).alias("visible"),
        key.alias("blend_key"))


_CHECK_SCHEMA = T.StructType([T.StructField("ref_id", T.LongType()), T.StructField("uri", T.StringType()),
                              T.StructField("status", T.StringType()), T.StructField("doc_id", T.LongType()),
                              T.StructField("layer_idx", T.IntegerType())])


def run_reference_check(ref_stream: DataFrame, docs: DataFrame, catalog: DataFrame, ids: DataFrame,
                        out: str, checkpoint: str) -> None:
    """Check each batch of arriving references and append the results."""

    def check(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(references.check_against(batch, docs, catalog, ids), out, batch_id)

    q = (ref_stream.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def reference_check_stream(spark: SparkSession, root: str) -> DataFrame:
    """Reference statuses for every reference seen so far on the stream."""
    base = stream_root(spark, "reference_check_stream", root)
    layers = read_table(spark, root, LAYERS)
    # the current catalog and id index, written once per run and read by every batch
    catalog, _ = materialize(current_catalog(spark, root).select("doc_id", "dir", "leaf", "layer_idx"), "stream-catalog")
    ids, _ = materialize(id_winners(layers.select("doc_id", "layer_idx", "layer_type", "layer_id")), "stream-ids")
    docs = read_table(spark, root, DOCS).select("doc_id", "doc_name")
    out = os.path.join(base, "status")
    run_reference_check(table_stream(spark, root, REFS).select("ref_id", "uri"), docs, catalog, ids, out,
                        os.path.join(base, "checkpoint"))
    return read_batches(spark, out, _CHECK_SCHEMA).select(*_CHECK_SCHEMA.fieldNames())


_INGEST_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("status", T.StringType()),
                               T.StructField("reason", T.StringType()), T.StructField("doc_name", T.StringType()),
                               T.StructField("doc_id", T.LongType()), T.StructField("width", T.IntegerType()),
                               T.StructField("height", T.IntegerType()), T.StructField("depth", T.IntegerType()),
                               T.StructField("color_mode", T.IntegerType()),
                               T.StructField("layer_count", T.IntegerType())])


def run_file_ingest(file_stream: DataFrame, out: str, checkpoint: str, folder: str | None = None) -> None:
    """Ingest arriving files: per batch, write the summary and the corpus
    tables as partition ``batch_id=<n>`` of tables that all batches share (a
    replayed batch keeps what it finished before).

    Spark's file sources never emit zero-length files; with ``folder`` each
    batch also lists the folder's empty files not reported by an earlier
    batch, so they get their error rows."""
    summary = os.path.join(out, "summary")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if folder is not None:
            new_empty = files.empty_files(spark, folder)
            if _exists(spark, summary):
                seen = spark.read.parquet(summary).filter(F.col("batch_id") < batch_id).select("path")
                new_empty = new_empty.join(seen, "path", "left_anti")
            batch = batch.unionByName(new_empty)
        written = files.ingest_to_corpus(batch, os.path.join(out, "corpus"), f"batch_id={batch_id}")
        write_batch_partition(files.file_summary(spark.read.parquet(written[files.PARSED])), summary, batch_id)

    q = (file_stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def ingest_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Load summaries of every file that has arrived so far."""
    base = stream_root(spark, "ingest_files_stream", root)
    out = os.path.join(base, "out")
    run_file_ingest(table_stream(spark, root, FILES), out, os.path.join(base, "checkpoint"))
    return read_batches(spark, os.path.join(out, "summary"), _INGEST_SCHEMA).select(*_INGEST_SCHEMA.fieldNames())
