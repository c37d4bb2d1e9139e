"""Draw the documents that look most like a target corpus.

Documents are bags of hashed features: runs of up to ``longest`` words, each in
the bucket that its CRC-32 picks.  A bucket is worth the log of how much more
frequent it is in the target than in the corpus, and a document's weight is the
mean worth of its features.  Gumbel noise on top turns picking the highest
scores into drawing without replacement by weight.

The distinct words of a slice of text form an Aho-Corasick dictionary, bounded
by delimiters, that holds each word's CRC and length.  One scan of the slice then
yields the payloads of all words in order, and those of neighbours combine into
the CRC of the run they form, without reading the text again.

Texts that are null or hold no word have no features and weight 0.  A document
repeated under one id counts, and is drawn, once for each row."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .words import alphabet, buffer, pack, split_words, text_slices

BUCKETS = 10_000
SLICE = 8 << 20       # bytes of text under one dictionary
LONG = 200            # longer words enter the dictionary under a short name
_WORDS = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)
_SPACED = bytes(int(c) if word else 32 for c, word in zip(_WORDS.fold, _WORDS.word))


def _zero_bytes() -> list[np.ndarray]:
    """For each power of two, what so many zero bytes make of a CRC, one table
    for each of its four bytes."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    start = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [crc[start & 255] ^ (start >> 8)]
    while len(tables) < 32:
        tables.append(_shift(tables[-1], tables[-1]))
    return tables


def _shift(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZERO_BYTES = _zero_bytes()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from those of both and the second's length."""
    for i in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> i & 1, _shift(_ZERO_BYTES[i], left), left)
    return left ^ right


def word_payloads(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length in bytes of every word in lower case, and the number of the
    first word of each text."""
    words = split_words(texts, _WORDS)
    data = buffer(texts)[0].tobytes().translate(_SPACED)
    _, distinct = np.unique(words.hash, return_index=True)
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    names: dict[bytes, bytes] = {}
    crc, length = np.zeros(len(distinct), np.uint32), (words.end - words.start)[distinct]
    for entry, (start, end) in enumerate(zip(words.start[distinct].tolist(), words.end[distinct].tolist())):
        word = name = data[start:end]
        if len(word) > LONG:
            # No word holds the byte 1, which delimits words in texts.
            name = names[word] = b"\x01%d" % len(names)
        crc[entry] = zlib.crc32(word)
        dictionary.add_word(f" {name.decode()} ", entry)     # the place of its payload
    if not distinct.size:
        return crc, length, words.first
    # Texts may touch: a word's end at the border of two texts needs a space.
    bounds = buffer(texts)[1].tolist()
    data = b" ".join([b"", *(data[a:b] for a, b in zip(bounds, bounds[1:])), b""])
    if names:
        data = re.sub(rb"[^ ]{%d,}" % (LONG + 1), lambda found: names[found[0]], data)
    dictionary.make_automaton()
    found = np.fromiter(map(itemgetter(1), dictionary.iter(data.decode())), np.int64, len(words.start))
    return crc[found], length[found], words.first


def run_buckets(crc: np.ndarray, length: np.ndarray, first: np.ndarray, longest: int,
                buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of up to ``longest`` words within a text, text by text,
    and the first feature of each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own, found, runs = [text], [crc % buckets], crc
    for size in range(1, longest):
        runs = joined_crc(runs[:-1], np.uint32(zlib.crc32(b" ")), np.ones(len(runs[:-1]), np.int64))
        runs = joined_crc(runs, crc[size:], length[size:])
        whole = text[size:] == text[:len(text) - size]
        own.append(text[size:][whole])
        found.append(runs[whole] % buckets)
    order = np.argsort(np.concatenate(own), kind="stable")
    counts = np.bincount(np.concatenate(own), minlength=len(first) - 1)
    return np.concatenate(found)[order], np.concatenate([[0], np.cumsum(counts)])


def _features(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            crc, length, first = word_payloads(batch.column(1))
            found, start = run_buckets(crc, length, first, longest, buckets)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(first)), pack(found.astype(_width(buckets)), start)],
                                  names=["doc_id", "n_words", "features"])
    return run


def _width(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def bucket_features(documents: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the bucket of each as bytes."""
    return documents.select("doc_id", "text").mapInArrow(
        _features(longest, buckets), "doc_id long, n_words long, features binary")


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(buffer(batch.column(0))[0].view(_width(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "uses": pa.array(total[used])})
    return run


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds."""
    uses = [0] * buckets
    counted = features.select("features").mapInArrow(_count(buckets), "bucket long, uses long")
    for row in counted.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():     # one row for each bucket
        uses[row["bucket"]] = row["uses"]
    return uses


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """What a feature in each bucket is worth, in thousandths."""
    buckets, all_corpus, all_target = len(corpus), sum(corpus), sum(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus, target)], dtype=np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _width(len(gains))
        for batch in batches:
            data, bounds = buffer(batch.column(2))
            first = bounds // np.dtype(width).itemsize
            total = np.concatenate([[0], np.cumsum(gains[data.view(width)])])[first]
            count = np.diff(first)
            weight = np.where(count > 0, np.diff(total) // np.maximum(count, 1), 0)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(count), pa.array(weight)],
                                  names=["doc_id", "n_words", "n_features", "weight"])
    return run


def _noise(seed: str):
    """Standard Gumbel noise in thousandths, fixed for each document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = 10,
             least_words: int = 20, seed: str = "2024") -> DataFrame:
    """All documents with ``n_features``, ``weight``, ``score`` and ``rank``, which is
    null for those not drawn.  Drawn are ``percent`` of the documents with at least
    ``least_words`` words.  ``target`` holds texts."""
    spark = documents.sparkSession
    features, _ = materialize(bucket_features(documents, longest, buckets), "features")
    wanted = bucket_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    weighed = features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored, _ = materialize(weighed.withColumn("score", F.col("weight") + _noise(seed)), "scored")

    # Rows keep their place in the global order: the partition in the upper bits, the row below.
    fit = F.col("n_words") >= least_words
    ordered, _ = materialize(scored.orderBy(F.desc(fit), F.desc("score"), "doc_id").withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.count_if(fit)).collect())
    drawn = percent * sum(size[2] for size in sizes) // 100
    before, rows = 0, []
    for number, size, _ in sizes:     # one row for each partition
        rows.append((number, before))
        before += size
    starts = F.broadcast(spark.createDataFrame(rows, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn("part", part).join(starts, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample_report(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark texts."""
    return resample(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
