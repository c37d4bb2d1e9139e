"""The vectors with the largest inner products, exactly, by sorted lists.

Each block of vectors keeps one list per dimension, sorted by value.  A query
reads all lists from the end that its sign favours, scores the vectors it meets,
and stops when even a vector with the best value left in every list could not
beat its k-th result (Fagin's threshold algorithm).

Components are turned into whole numbers first, so scores are exact.  Vectors
that are null or hold null or non-finite components take no part, and vectors
of different lengths never meet."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize

K = 5
SCALE = 256
QUERIES = 20_000       # queries that tasks hold at a time
BLOCK = 4096           # vectors under one set of lists
FIRST_DEPTH = 32
_NONE = -1 << 62       # below any score


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int = SCALE) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by length: their ids, and floor(scale * x) of each
    component."""
    found: dict[int, list] = defaultdict(list)
    for name, vector in zip(ids.to_pylist(), vectors):
        if name is not None and vector.is_valid and not vector.values.null_count:
            value = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(value).all():
                found[len(value)].append((name, np.floor(scale * value)))
    return {size: (np.array([name for name, _ in rows], dtype=np.int64), np.array([v for _, v in rows], ndmin=2))
            for size, rows in found.items()}


class Lists:
    """Vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, name: int, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge this block's best into the query's results so far."""
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen, depth, count = np.zeros(len(self.ids), dtype=bool), 0, len(self.ids)
        seen[self.ids == name] = True
        while depth < count:
            stop = min(count, 4 * depth or FIRST_DEPTH)
            new = np.zeros(count, dtype=bool)
            new[self.order[count - stop:count - depth, up]] = True
            new[self.order[depth:stop, down]] = True
            if not len(up) + len(down):
                new[:] = True     # every score is 0
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            score = (self.vectors[new] @ query).astype(np.int64)
            better = score >= scores[-1]
            both, names = np.concatenate([scores, score[better]]), np.concatenate([ids, self.ids[new[better]]])
            best = np.lexsort((names, -both))[:len(scores)]
            scores[:], ids[:] = both[best], names[best]
            left = self.values[count - stop, up] @ query[up] + self.values[stop - 1, down] @ query[down]
            if left < scores[-1]:
                break
            depth = stop


def _search(queries, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = {size: (np.full((len(names), k), _NONE), np.zeros((len(names), k), dtype=np.int64))
                   for size, (names, _) in queries.value.items()}
        for batch in batches:
            for size, (ids, vectors) in whole_vectors(batch.column(0), batch.column(1), scale).items():
                if size not in results:
                    continue
                for begin in range(0, len(ids), BLOCK):
                    lists = Lists(ids[begin:begin + BLOCK], vectors[begin:begin + BLOCK])
                    for name, query, scores, found in zip(*queries.value[size], *results[size]):
                        lists.search(int(name), query, scores, found)
        for size, (scores, found) in results.items():
            row, column = np.nonzero(scores != _NONE)
            yield pa.record_batch({"query_id": pa.array(queries.value[size][0][row]),
                                   "vec_id": pa.array(found[row, column]), "score": pa.array(scores[row, column])})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, scale: int = SCALE, at_once: int = QUERIES) -> DataFrame:
    """The ``k`` best other vectors for each query: ``query_id``, ``rank`` from
    1, ``vec_id``, ``score``; ties go to the smaller id.  Both tables hold
    ``vec_id`` and ``embedding``.  A query that is given twice is answered once; of
    different vectors under one id, the largest asks."""
    spark, vectors = vectors.sparkSession, vectors.select("vec_id", "embedding")
    queries = queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    blocks, written = max(1, -(-queries.count() // at_once)), []
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        held = spark.sparkContext.broadcast(
            {size: part for size, part in whole_vectors(rows["vec_id"], rows["embedding"], scale).items() if size})
        found = vectors.mapInArrow(_search(held, k, scale), "query_id long, vec_id long, score long")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        # written before the next block starts, so that the driver and the tasks hold one block of queries
        written.append(materialize(best.select("query_id", "rank", "vec_id", "score"), "best-vectors")[1])
        held.destroy()
    return spark.read.parquet(*written)


def top_k_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
