"""The main text of web pages.

For each site a wrapper is inferred from a few of its pages (``wrappers``), and
then every page is read through the wrapper of its site.  Pages without a usable
address form one site.  A null or empty page has an empty text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .words import text_slices
from .wrappers import extract, infer, load

SAMPLE = 8                       # pages of a site that its wrapper is inferred from, at most
SMALL = 16 << 20                 # bytes of wrappers that each task may hold


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def site_wrappers(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``host`` and ``wrapper`` of every site.

    The sample is one page from each of ``sample`` hash classes of a site, so no
    task ever gathers a site's pages."""
    chosen, _ = materialize(
        pages.select(_host().alias("host"), F.pmod(F.xxhash64("page_id"), F.lit(sample)).alias("share"), "page_id")
        .where("page_id is not null").groupBy("host", "share").agg(F.min("page_id").alias("page_id")), "sites")
    ids = chosen.select("host", "page_id")
    if chosen.count() * 16 <= SMALL:
        ids = F.broadcast(ids)
    samples = pages.select("page_id", "html").join(ids, "page_id").select("host", "html")

    def learn(group: pa.Table) -> pa.Table:
        html = [page for page in group["html"].to_pylist() if page]
        return pa.table({"host": group["host"].slice(0, 1), "wrapper": [infer(sorted(html)[:sample])]})

    return samples.groupBy("host").applyInArrow(learn, "host string, wrapper string")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = infer([])
    for batch in text_slices(batches, "html"):
        texts = [extract(html, load(wrapper or bare)) for html, wrapper in
                 zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                              names=["page_id", "url", "text"])


def main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""
    wrappers, _ = materialize(site_wrappers(pages, sample), "wrappers")
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[0] or 0
    if size <= SMALL:
        wrappers = F.broadcast(wrappers)
    return (pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host", "left")
            .select("page_id", "url", "html", "wrapper").mapInArrow(_read, "page_id long, url string, text string"))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, and its length."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
