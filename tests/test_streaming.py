import os
import tempfile


from strata.operators.catalog import asset_catalog
from strata.sources.corpus import EDITS, Corpus, read_table
from strata.streaming import jobs
from strata.streaming.tables import VersionedTable


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latest_edits_survive_restart_and_repeats(spark, sf001):
    edits = read_table(spark, sf001, EDITS)
    src = tempfile.mkdtemp(prefix="edits-src-")
    base = tempfile.mkdtemp(prefix="edits-run-")
    state, ckpt = os.path.join(base, "state"), os.path.join(base, "ckpt")
    first, second = edits.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(src, "part0"))
    stream = lambda: spark.readStream.schema(edits.schema).parquet(os.path.join(src, "*"))
    jobs.run_latest_property_edits(stream(), state, ckpt)
    # a stop, then more rows (including resent ones) arrive
    second.unionByName(first.limit(20)).write.parquet(os.path.join(src, "part1"))
    jobs.run_latest_property_edits(stream(), state, ckpt)
    jobs.run_latest_property_edits(stream(), state, ckpt)
    got = VersionedTable(spark, state).latest()
    want = jobs.merge_latest(None, jobs.property_values(edits))
    cols = ["doc_id", "layer_idx", "field", "edit_seq", "value"]
    assert _rows(got, cols) == _rows(want, cols)


def test_file_stream_from_folder_and_rerun(spark):
    """Files dropped into a folder are ingested once, across restarts."""
    import struct
    from strata.streaming.tables import file_stream, read_batches
    folder = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="ingest-run-")

    def doc(w):  # a made-up minimal document
        return b"8BPS" + struct.pack(">H6xHIIHH", 1, 3, 2, w, 8, 3) + b"\0" * 12 + b"\0\0" + b"\xff" * (6 * w)

    with open(os.path.join(folder, "a.psd"), "wb") as fh:
        fh.write(doc(2))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    jobs.run_file_ingest(file_stream(spark, folder), out, ckpt, folder)
    with open(os.path.join(folder, "b.psd"), "wb") as fh:
        fh.write(doc(3))
    with open(os.path.join(folder, "c.psd"), "wb") as fh:
        fh.write(b"")
    jobs.run_file_ingest(file_stream(spark, folder), out, ckpt, folder)
    jobs.run_file_ingest(file_stream(spark, folder), out, ckpt, folder)
    got = sorted((os.path.basename(r.path), r.status, r.width)
                 for r in read_batches(spark, os.path.join(out, "summary"), jobs._INGEST_SCHEMA).collect())
    assert got == [("a.psd", "loaded", 2), ("b.psd", "loaded", 3), ("c.psd", "error", None)]
    # all batches end up in the same corpus tables
    corpus = Corpus(spark, os.path.join(out, "corpus"))
    assert sorted(r.width for r in corpus.docs.collect()) == [2, 3]
    assert corpus.planes.count() == 6
    assert spark.read.parquet(os.path.join(out, "corpus", "errors")).count() == 1
