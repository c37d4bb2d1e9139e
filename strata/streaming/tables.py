"""Stream sources over corpus tables and idempotent batch outputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_dir, file_system, publish
from strata.sources.corpus import table_path


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, below the checkpoint dir.

    The cluster names the shared folder in ``spark.checkpoint.dir``; only when
    it is unset (a local session) is a temporary folder used instead.
    """
    base = checkpoint_dir(spark)
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if "://" not in source else \
        hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(base, "streams", job, digest)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table below ``root`` read as a stream of arriving Parquet files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def file_stream(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Raw files landing below ``folder`` as a stream of (path, modified_at,
    length, content); each file is picked up once."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("path", T.StringType(), False),
                           T.StructField("modificationTime", T.TimestampType(), False),
                           T.StructField("length", T.LongType(), False),
                           T.StructField("content", T.BinaryType(), True)])
    return (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))


class VersionedTable:
    """A table rewritten whole per batch as ``v=<batch_id>`` folders.

    Readers take the highest committed version.  A batch replayed after a
    failure builds its version from the version before it, unless that was
    finished, so the outcome is the same as a single run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        fs, p = file_system(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                if fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        publish(df, f"{self.path}/v={version}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Append-style output: each micro-batch owns ``batch_id=<n>``, which a
    replay keeps if it was finished."""
    publish(df, f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")
