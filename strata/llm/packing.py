"""Pack documents into training sequences, similar ones side by side.

A document's token counts are projected to three dimensions with fixed random
weights.  Its point lies at some distance along a Hilbert curve, which keeps
near points near, and documents are laid end to end in that order.  The stream
is cut every 2048 ids, so only the corpus's last sequence can need padding.

A null or empty text is a document of its end id alone.  Repeated rows and ids
are packed like any others; ties on the curve go by id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .tokens import grow, tokenize, tokenizer_path
from .words import mix

LENGTH = 2048
DIMENSIONS, BITS = 3, 10


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points with whole coordinates below
    ``2 ** bits``, one line each (Skilling's transposition)."""
    axes = [axis.astype(np.int64) for axis in points.T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = axis >> bit & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(flip)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


def curve_keys(ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Curve position of each document, from the ids of all of them."""
    points = np.empty((len(bounds) - 1, DIMENSIONS))
    vocabulary = np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)
    for axis in range(DIMENSIONS):
        weight = mix(vocabulary * np.uint64(DIMENSIONS) + np.uint64(axis + 1)) / 2.0 ** 63 - 1
        points[:, axis] = np.add.reduceat(weight.astype(np.float32)[ids], bounds[:-1], dtype=np.float64)
    points /= np.sqrt(np.diff(bounds))[:, None]
    cells = np.floor((1 << BITS) / (1 + np.exp(-points))).astype(np.int64)
    return {"curve": pa.array(hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS))}


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids before each document within its partition."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        total = np.cumsum(np.asarray(batch.column(1)))
        at = before + np.concatenate([[0], total[:-1]]) if len(total) else total
        before += int(total[-1]) if len(total) else 0
        yield pa.record_batch([batch.column(0), pa.array(np.full(len(total), part)), pa.array(at), batch.column(1)],
                              names=["row", "part", "at", "size"])


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple] = []
            for name, count, wide, data, at in zip(*(c.to_pylist() for c in batch.columns)):
                ids, start = grow(data, count, wide).astype("<u4"), 0
                while start < count:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, count - start)
                    pieces.append((name, start, size, count, sequence, offset, ids[start:start + size].tobytes()))
                    start += size
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*pieces) if pieces else [[]] * 7, [pa.int64()] * 6 + [pa.binary()])],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of documents and their places: ``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``, little-endian
    unsigned 32-bit integers."""
    spark = documents.sparkSession
    tokens, _ = materialize(tokenize(documents, tokenizer, curve_keys, ", curve long", doc_id, text), "tokens")
    places, _ = materialize(tokens.select("row", "n_tokens", "curve", "doc_id").repartitionByRange("curve", "doc_id")
                            .sortWithinPartitions("curve", "doc_id", "row").select("row", "n_tokens")
                            .mapInArrow(_running, "row long, part long, at long, size long"), "places")
    parts = places.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()     # one per partition
    begin = np.cumsum([0, *(row["size"] for row in parts)]).tolist()
    offsets = spark.createDataFrame([(row["part"], at) for row, at in zip(parts, begin)], "part long, begin long")
    places = places.join(F.broadcast(offsets), "part").select("row", (F.col("begin") + F.col("at")).alias("at"))
    return tokens.join(places, "row").select("doc_id", "n_tokens", "wide", "ids", "at").mapInArrow(
        _cut(length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
