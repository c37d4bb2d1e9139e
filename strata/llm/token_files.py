"""Token files: the ids of all documents in compact binary form.

Ids are replaced by their frequency rank, so that common ones are small, and
stored in one to four whole bytes each.  Control bytes, kept apart from the
data, hold the lengths of four numbers at a time; a table turns them into byte
positions, so decoding is a few array look-ups.

A file is Parquet, which any storage Spark knows can hold and which is only
visible once it is complete.  Each row is a block of whole documents in
ascending id order; files follow each other by ``part``.  The ranks lie beside
them under ``ranks``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, materialize

from .tokens import grow, tokenize, tokenizer_path
from .words import pack

BLOCK = 1 << 18     # ids in a block, unless one document has more
#: Lengths of the four numbers that a control byte describes.
LENGTHS = np.array([[(byte >> 2 * i & 3) + 1 for i in range(4)] for byte in range(256)], dtype=np.uint8)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    length = 1 + (numbers >= 1 << 8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[:len(numbers)] = length - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    used = np.arange(4) < length[:, None]
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` stored."""
    length = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count].astype(np.int64)
    start = np.cumsum(length) - length
    data = np.frombuffer(data + bytes(4), dtype=np.uint8)
    out = data[start].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(length > i)
        out[longer] |= data[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for count, wide, ids in zip(*(c.to_pylist() for c in batch.columns)):
            own = np.bincount(grow(ids, count, wide), minlength=len(total))
            own[:len(total)] += total
            total = own
    used = np.flatnonzero(total)
    yield pa.record_batch({"id": pa.array(used), "uses": pa.array(total[used])})


def _blocks(rank):
    """Documents arrive in order; each task numbers its ids from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, size, names, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            control, data = pack_numbers(rank.value[np.concatenate(ids)])
            return pa.record_batch(
                [pa.array([part], pa.int64()), pa.array([before], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([control]), pa.array([data])],
                names=["part", "before", "n_tokens", "doc_ids", "lengths", "control", "data"])

        for batch in batches:
            for name, count, wide, data in zip(*(c.to_pylist() for c in batch.columns)):
                names.append(name)
                ids.append(grow(data, count, wide))
                size += count
                if size >= BLOCK:
                    yield block()
                    before, size, names, ids = before + size, 0, [], []
        if ids:
            yield block()
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode all documents into token files under ``path``, a new folder."""
    spark = documents.sparkSession
    tokens, _ = materialize(tokenize(documents, tokenizer, doc_id=doc_id, text=text), "tokens")
    uses = (tokens.select("n_tokens", "wide", "ids").mapInArrow(_count, "id long, uses long")
            .groupBy("id").agg(F.sum("uses").alias("uses")).toPandas().sort_values(["uses", "id"], ascending=[False, True]))
    ids = uses["id"].to_numpy(dtype=np.int64)     # no more rows than the vocabulary has
    rank = np.zeros(ids.max(initial=0) + 1, dtype=np.uint32)
    rank[ids] = np.arange(len(ids))
    spark.createDataFrame([(ids.astype("<u4").tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select("doc_id", "n_tokens", "wide", "ids")
     .mapInArrow(_blocks(spark.sparkContext.broadcast(rank)),
                 "part long, before long, n_tokens long, doc_ids array<long>, lengths array<long>, control binary, "
                 "data binary").write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it) and ``ids``,
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = {row["part"]: row["n"] for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    order = sorted(parts)     # one entry per file
    begin = dict(zip(order, np.cumsum([0, *(parts[part] for part in order)]).tolist()))
    ids = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], dtype="<u4")
    shared = spark.sparkContext.broadcast((begin, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, ids = shared.value
        for batch in batches:
            for part, before, count, names, lengths, control, data in zip(*(c.to_pylist() for c in batch.columns)):
                first = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch([pa.array(names, pa.int64()), pa.array(first[:-1] + begin[part] + before),
                                       pack(ids[unpack_numbers(control, data, count)], first)],
                                      names=["doc_id", "start", "ids"])
    return blocks.select("part", "before", "n_tokens", "doc_ids", "lengths", "control", "data").mapInArrow(
        run, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files of all documents, read them back, and list where each
    document's ids lie, with a checksum."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_path())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
