"""Drop lines that many documents share: menus, licences, boilerplate.

Lines are compared by a hash of their key, the line without white space at
both ends and with A-Z in lower case.  Counting is one aggregation over
hashes.  The frequent ones go into minimal perfect hash indexes, each with an
array of fingerprints and one of counts, and documents look their lines up in
these arrays; no line is joined to anything.

Documents without text are one empty line.  Blank lines have no key and always
stay.  A document repeated under one id counts once for each row."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .words import SPACES, alphabet, buffer, byte_hashes, carry, mix, pack, range_hashes, signed, text_slices, unsigned

MIN_DOCUMENTS = 10
SHARD_LINES = 250_000     # lines in one index, about 8 MB
SHARDS_AT_ONCE = 8        # indexes that a task holds at a time
_PLAIN = alphabet(SPACES, lower=True)


class Lines(NamedTuple):
    """Byte ranges of lines, the lines of each text, keys, and blanks."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray
    blank: np.ndarray


def split_lines(texts: pa.Array) -> Lines:
    """Every line of every text, empty ones included."""
    data, bounds = buffer(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    before = np.searchsorted(breaks, bounds)
    first = before + np.arange(len(bounds))
    start, end = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    start[first[:-1]], end[first[1:] - 1] = bounds[:-1], bounds[1:]
    text = np.searchsorted(bounds, breaks, side="right") - 1
    start[np.arange(len(breaks)) + text + 1] = breaks + 1
    end[np.arange(len(breaks)) + text] = breaks
    solid = np.flatnonzero(_PLAIN.word[data])
    left, right = np.searchsorted(solid, start), np.searchsorted(solid, end)
    blank = left == right
    solid = np.append(solid, 0)
    begin = np.where(blank, start, solid[np.minimum(left, len(solid) - 1)])
    stop = np.where(blank, start, solid[right - 1] + 1)
    return Lines(start, end, first, byte_hashes(_PLAIN.fold[data], begin, stop), blank)


def _text_keys(lines: Lines) -> np.ndarray:
    """One key for each text, from the keys of its lines that are not blank."""
    first = np.concatenate([[0], np.cumsum(~lines.blank)])[lines.first]
    return range_hashes(lines.key[~lines.blank], first[:-1], first[1:])


def _count(copies: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lines = split_lines(batch.column(0))
            text = np.repeat(np.arange(batch.num_rows), np.diff(lines.first))[~lines.blank]
            key = lines.key[~lines.blank]
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            for whole, keys in enumerate([key[new], _text_keys(lines)] if copies else [key[new]]):
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch({"key": signed(keys), "documents": pa.array(counts.astype(np.int64)),
                                       "whole": pa.array(np.full(len(keys), bool(whole)))})
    return run


def line_counts(documents: DataFrame, text: str = "text", copies: bool = False) -> DataFrame:
    """In how many documents each line key occurs: ``key``, ``documents``.  With
    ``copies`` also how many documents have each text key (``whole``)."""
    return (documents.select(F.col(text).alias("text")).mapInArrow(_count(copies), "key long, documents long, whole boolean")
            .groupBy("key").agg(F.sum("documents").alias("documents"), F.max("whole").alias("whole")))


class LineIndex:
    """A minimal perfect hash over line keys with parallel arrays.

    Keys that collide on one level move on to the next; a key's number is how
    many bits are set before its own."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            slot = self._slot(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slot, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[slot]]
        sizes = [int(level.sum()) for level in self.levels]
        self.before = [np.cumsum(level, dtype=np.int32) - 1 + sum(sizes[:i]) for i, level in enumerate(self.levels)]
        self.fingerprints, self.counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
        number = self._number(keys)
        self.fingerprints[number], self.counts[number] = keys, counts

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number = np.zeros(len(keys), dtype=np.int64)
        open_ = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            slot = self._slot(keys[open_], i, len(level))
            found = level[slot]
            number[open_[found]] = self.before[i][slot[found]]
            open_ = open_[~found]
        return number

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Counts of the keys, 0 for those not indexed."""
        if not len(self.counts):
            return np.zeros(len(keys), dtype=np.int64)
        number = self._number(keys)
        return np.where(self.fingerprints[number] == keys, self.counts[number], 0)


def _look_up(indexes, shards: int, again: bool, last: bool, copies: bool):
    """One look-up pass.  It marks lines, and texts that repeat; the last pass
    knows all marks and drops the lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, more = batch.column(1), batch.schema.names[4 if again else 2:]
            lines = split_lines(texts)
            drop, copied = np.zeros(len(lines.key), dtype=bool), np.zeros(len(texts), dtype=bool)
            if again:
                drop, copied = buffer(batch.column(2))[0].astype(bool), np.array(batch.column(3)).astype(bool)
            whole = _text_keys(lines) if copies else np.zeros(0, dtype=np.uint64)
            shard, whole_shard = lines.key % np.uint64(shards), whole % np.uint64(shards)
            for number, index in indexes.value.items():
                held = np.flatnonzero((shard == np.uint64(number)) & ~lines.blank)
                drop[held] = index.lookup(lines.key[held]) > 0
                held = np.flatnonzero(whole_shard == np.uint64(number))
                copied[held] = index.lookup(whole[held]) > 0
            if not last:
                yield pa.record_batch([batch.column(0), texts, pack(drop.view(np.uint8), lines.first), pa.array(copied),
                                       *map(batch.column, more)], names=["doc_id", "text", "marks", "copied", *more])
                continue
            if copies:
                rest = np.add.reduceat((~drop & ~lines.blank).astype(np.int64), lines.first[:-1])
                drop &= np.repeat((rest > 0) | ~copied, np.diff(lines.first))
            total, dropped = np.diff(lines.first), np.add.reduceat(drop.astype(np.int64), lines.first[:-1])
            if dropped.any():
                data, out = buffer(texts)[0].tobytes(), texts.to_pylist()
                for i in np.flatnonzero(dropped):
                    own = range(lines.first[i], lines.first[i + 1])
                    out[i] = b"\n".join(data[lines.start[j]:lines.end[j]] for j in own if not drop[j]).decode()
                texts = pa.array(out, pa.string())
            yield pa.record_batch([batch.column(0), texts, pa.array(total), pa.array(dropped), *map(batch.column, more)],
                                  names=["doc_id", "text", "n_lines", "n_dropped", *more])
    return run


def _shard_index(shards: int):
    def build(group: pa.Table) -> pa.Table:
        keys = unsigned(group["key"].combine_chunks())
        index = LineIndex(keys, group["documents"].to_numpy())
        return pa.table({"shard": pa.array([int(keys[0] % np.uint64(shards))], pa.int64()),
                         "index": [pickle.dumps(index)]})
    return build


def drop_shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, doc_id: str = "doc_id",
                      text: str = "text", keep: Sequence[str] = (), copies: bool = False,
                      shard_lines: int = SHARD_LINES) -> DataFrame:
    """Documents without the lines that ``min_documents`` or more of them hold.

    Returns ``doc_id``, ``text`` (the lines left, joined by line feeds),
    ``n_lines`` before dropping, ``n_dropped``, and the columns ``keep``.  With ``copies``,
    documents without any other line stay whole if another document has the same
    lines: they are copies of each other and no boilerplate.  Tasks hold the indexes of a few shards at a time; more
    frequent lines mean more passes."""
    spark = documents.sparkSession
    frequent, _ = materialize(line_counts(documents, text, copies).where(
        F.col("documents") >= F.when(F.col("whole"), 2).otherwise(min_documents)).select("key", "documents"), "lines")
    shards = max(1, -(-frequent.count() // shard_lines))
    # Spark's longs are signed: for keys below 0, add 2^64 mod shards.
    shard = F.pmod(F.pmod("key", F.lit(shards)) + F.when(F.col("key") < 0, (1 << 64) % shards).otherwise(0),
                   F.lit(shards))
    indexes, _ = materialize(frequent.withColumn("shard", shard).groupBy("shard")
                             .applyInArrow(_shard_index(shards), "shard long, index binary"), "line-indexes")
    out = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    for at in range(0, shards, SHARDS_AT_ONCE):
        if at:
            out, _ = materialize(out, "lines-marked")
        last = at + SHARDS_AT_ONCE >= shards
        rows = indexes.where(F.col("shard").between(at, at + SHARDS_AT_ONCE - 1)).collect()
        held = spark.sparkContext.broadcast({row["shard"]: pickle.loads(row["index"]) for row in rows})
        own = "n_lines long, n_dropped long" if last else "marks binary, copied boolean"
        out = out.mapInArrow(_look_up(held, shards, at > 0, last, copies),
                             carry(documents, keep, f"doc_id long, text string, {own}"))
    return out


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shared lines dropped from all documents, with a digest of what is left."""
    left = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
