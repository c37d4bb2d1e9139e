"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a written table.  All but the
last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality import classify
from strata.llm.tokens import tokenizer_path
from strata.session import materialize, ship_package


BATCH = 16 << 20     # bytes of rows that Python workers get at a time, however long the texts


def _bounded(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text."""
    _bounded(spark)
    return classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("keep").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, and documents that held
    nothing else.  Copies of one text stay whole for the next stage."""
    _bounded(spark)
    left = drop_shared_lines(docs, keep=["lang", "source"], copies=True)
    return _with_text(left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: 80 % of all
    groups of five words in common."""
    _bounded(spark)
    later = near_duplicates(docs, share=80, shingle=5).where("component_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark texts out of documents.  One that held nothing else goes."""
    _bounded(spark)
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), cut=True, keep=["lang", "source"])
    return _with_text(found.where((F.size("spans") == 0) | F.col("text").rlike(r"\w")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay documents into sequences of 2048 tokens."""
    _bounded(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
