"""Session helpers: a tuned local session for development, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and coalesces partitions at runtime, and
# splits skewed join partitions (one large document can hold a big share of
# all layers).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strata", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, ready for ``DataFrame.checkpoint``.

    It is the cluster's ``spark.checkpoint.dir``.  Only a session without
    that setting (a local run) falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        value = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir() or value


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whatever the driver's
    working folder: zip it on the driver and hand it to Spark, which copies
    it to every executor.  Done once per SparkContext."""
    import shutil
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, "_strata_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="strata-pkg-")
    archive = shutil.make_archive(os.path.join(base, "strata"), "zip", os.path.dirname(pkg), "strata")
    sc.addPyFile(archive)
    sc._strata_shipped = True


def materialize(df, label: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it
    back: the lineage is cut, and unlike a checkpointed RDD the result keeps
    file statistics for the planner.  Returns the DataFrame and its path,
    which the caller may remove once nothing reads it."""
    import uuid
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path), path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(df, path: str) -> None:
    """Write ``df`` as the table at ``path``, where it appears whole or not at
    all.  A table that an earlier run finished stays as it is, so that a
    restart neither repeats nor replaces rows."""
    import uuid
    spark = df.sparkSession
    fs, target = file_system(spark, path)
    if fs.exists(target):
        return
    folder, name = os.path.split(path.rstrip("/"))
    aside = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    df.write.parquet(aside)
    if not fs.rename(file_system(spark, aside)[1], target):
        raise OSError(f"cannot move {aside} to {path}")
