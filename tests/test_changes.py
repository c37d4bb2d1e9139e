"""What versions and co-located tables store, and how they read."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import catalog, edits
from strata.sources.corpus import (BLOCKS, DOCS, EDITS, LAYERS, PLANES, TEXTS,
                                   NewVersion, changed_rows, colocate_corpus_job, read_table)

KEYS = ["doc_id", "layer_key"]


@pytest.fixture
def out():
    return os.path.join(tempfile.mkdtemp(prefix="changes-"), "new")


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _corpus_with(spark, root, folder, asked):
    """A version of the corpus in ``root`` that differs in its edit log alone."""
    version = NewVersion(spark, "test", folder)
    log = read_table(spark, root, EDITS)
    version.write(EDITS, log.limit(0).unionByName(asked, allowMissingColumns=True))
    version.finish(root)
    return folder


def test_deleting_a_layer_writes_no_planes(spark, sf001, out):
    layer = read_table(spark, sf001, PLANES).filter("layer_key > 0").select(*KEYS).first()
    asked = read_table(spark, sf001, LAYERS).filter(F.struct(*KEYS) == F.struct(*map(F.lit, layer))).select(
        F.lit(1).cast("long").alias("edit_id"), "doc_id", F.lit(1).cast("long").alias("edit_seq"), "layer_idx",
        F.lit("delete").alias("action"))
    root = _corpus_with(spark, sf001, out + "-log", asked)
    edits.delete_layers_job(spark, root, out)
    for name in (PLANES, TEXTS, BLOCKS):
        rows, gone = changed_rows(spark, out, name)
        assert rows is None and [tuple(r) for r in gone.collect()] == [tuple(layer)]
    rows, _ = changed_rows(spark, out, LAYERS)
    assert {r["doc_id"] for r in rows.select("doc_id").collect()} <= {layer["doc_id"]}
    planes = read_table(spark, sf001, PLANES)
    _same(read_table(spark, out, PLANES), planes.filter(F.struct(*KEYS) != F.struct(*map(F.lit, layer))))


def test_one_logo_in_many_documents_is_stored_once(spark, sf001, out):
    docs, layers, planes = (read_table(spark, sf001, name) for name in (DOCS, LAYERS, PLANES))
    logo = layers.filter("layer_type = 0 and right > left and bottom > top").join(
        docs.filter("color_mode = 3 and depth = 8"), "doc_id").join(planes, KEYS, "left_semi").select(
        "doc_id", "layer_idx", "layer_key").first()
    asked = docs.filter("color_mode = 3 and depth = 8").select(
        "doc_id", F.col("doc_id").alias("edit_id"), F.lit(1).cast("long").alias("edit_seq"), F.lit(0).alias("layer_idx"),
        F.lit("copy_from").alias("action"), F.lit(-1).alias("to_idx"), F.lit(logo["doc_id"]).alias("src_doc_id"),
        F.lit(logo["layer_idx"]).alias("src_layer_idx"))
    root = _corpus_with(spark, sf001, out + "-log", asked)
    report = edits.copy_layers_job(spark, root, out)
    copies = report.filter("ok").count()
    own = planes.filter((F.col("doc_id") == logo["doc_id"]) & (F.col("layer_key") == logo["layer_key"]))
    rows, _ = changed_rows(spark, out, PLANES)
    pixels = spark.read.parquet(os.path.join(out, "changes", PLANES, "pixels"))
    assert copies > 50 and rows.count() == copies * own.count()
    assert pixels.count() == own.select("data").distinct().count()
    new = read_table(spark, out, PLANES).join(report.filter("ok").select(*KEYS), KEYS, "left_semi")
    assert new.count() == copies * own.count()
    values = ["channel_id", "width", "height", "compression", "data"]
    _same(new.select(*values).distinct(), own.select(*values).distinct())


def test_unfinished_versions_cannot_be_read(spark, sf001, out):
    version = NewVersion(spark, "test", out)
    version.change(LAYERS, read_table(spark, sf001, LAYERS).limit(3))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, out, LAYERS)
    version.finish(sf001)
    assert read_table(spark, out, LAYERS).count() == read_table(spark, sf001, LAYERS).count()


def _exchanges(df) -> list[str]:
    """What each exchange of a plan carries."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\n\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
