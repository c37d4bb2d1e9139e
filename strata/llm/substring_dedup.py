"""Cut passages that an earlier document already holds.

A repeat is a run of ``window`` or more words that also stands in a document
with a smaller id.  Every window elects an anchor, the smallest hash among its
short word groups, so equal windows elect equal anchors.  Documents first meet
on these few anchors.  The windows around shared ones are then compared by their
hashes, and equal windows that overlap join to the maximal repeats that are cut.

Within a batch the earliest holder of an anchor or window speaks for all, so
a passage found in any share of the documents sends one row per batch.

Documents without words hold nothing and keep nothing.  Rows that share an id
count as one document.  Ids must not be null for a document to take part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .filters import key_filter
from .words import SPACES, alphabet, buffer, complete, pack, sequence_hashes, signed, split_words, text_slices

WINDOW = 13
ANCHOR = 5
_WORDS = alphabet(SPACES, lower=False)
_ROWS = "key long, doc_id long, owners binary, windows binary"


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: its hash, its anchor, its text and its first word."""
    words = split_words(texts, _WORDS)
    at = complete(words.first, window)
    if not len(at):
        return at.astype(np.uint64), at.astype(np.uint64), at, at
    size = min(ANCHOR, window)
    least = sequence_hashes(words.hash, size)
    reach, span = 1, window - size + 1
    while reach < span:     # least[i] covers the `reach` groups from i on
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.searchsorted(words.first, at, side="right") - 1
    return sequence_hashes(words.hash, window)[at], least[at], text, at


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            _, anchor, text, _ = _windows(batch.column(1), window)
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor, owner = anchor[new], np.asarray(batch.column(0))[text[new]]
            order = np.argsort(anchor)
            anchor, owner = anchor[order], owner[order]
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else order
            if len(first):
                yield pa.record_batch({"key": signed(anchor[first]), "low": pa.array(np.minimum.reduceat(owner, first)),
                                       "high": pa.array(np.maximum.reduceat(owner, first))})
    return run


def _extend(seeds, window: int):
    """Hashes of the windows around shared anchors.  Those that an earlier document of the
    batch holds are settled; the rest ask the other batches, packed by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            key, anchor, text, _ = _windows(batch.column(1), window)
            held = np.flatnonzero(seeds.value(anchor))
            key, anchor, owner = key[held], anchor[held], np.asarray(batch.column(0))[text[held]]
            order = np.lexsort((owner, key, anchor))
            key, anchor, owner = key[order], anchor[order], owner[order]
            same = key[1:] == key[:-1]
            new = np.ones(len(key), dtype=bool)
            new[1:] = ~same | (owner[1:] != owner[:-1])
            first = np.ones(len(key), dtype=bool)
            first[1:] = ~same
            later = new & ~first
            yield from _repeats(key[later], owner[later], owner[later])
            key, anchor, owner = key[first], anchor[first], owner[first]
            if len(key):
                at = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
                yield pa.record_batch([signed(anchor[at[:-1]]), pa.nulls(len(at) - 1, pa.int64()), pack(owner, at),
                                       pack(key, at)], names=["key", "doc_id", "owners", "windows"])
    return run


def _repeats(key: np.ndarray, owner: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hashes of repeated windows, a row for each document and ``part``."""
    if len(key):
        order = np.lexsort((part, owner))
        key, owner, part = key[order], owner[order], part[order]
        at = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]), [True]]))
        yield pa.record_batch([signed(key[at[:-1]]), pa.array(owner[at[:-1]]), pa.nulls(len(at) - 1, pa.binary()),
                               pack(key, at)], names=["key", "doc_id", "owners", "windows"])


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal windows have equal anchors, so all that ask for one stand in one
    partition; only the earliest document is no repeat.  Settled rows pass."""
    keys, owners, anchors = [], [], []
    for batch in batches:
        asks = batch.column(1).is_null()
        yield batch.filter(pc.invert(asks))
        batch = batch.filter(asks)
        owners.append(buffer(batch.column(2))[0].view(np.int64))
        windows, bounds = buffer(batch.column(3))
        keys.append(windows.view(np.uint64))
        anchors.append(np.repeat(np.asarray(batch.column(0)), np.diff(bounds) // 8))
    if keys:
        key, owner, anchor = np.concatenate(keys), np.concatenate(owners), np.concatenate(anchors)
        order = np.lexsort((owner, key))
        key, owner, anchor = key[order], owner[order], anchor[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
        later = owner != np.repeat(owner[first], np.diff(np.append(first, len(key))))
        yield from _repeats(key[later], owner[later], anchor[later])


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, repeats = batch.column(1), batch.column(2)
            kept, total, removed, spans = [], [], [], []
            for text, found in zip(texts.to_pylist(), repeats.to_pylist()):
                words = text.encode().split()
                runs: list[dict] = []
                if found:
                    own = split_words(pa.array([text]), _WORDS)
                    hashes = sequence_hashes(own.hash, window)
                    hit = np.flatnonzero(np.isin(hashes, np.frombuffer(b"".join(found), dtype=np.uint64)))
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    np.add.at(edges, hit, 1)
                    np.add.at(edges, hit + window, -1)
                    gone = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
                    starts, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:])
                    runs = [{"start": int(a), "words": int(b - a)} for a, b in zip(starts, ends)]
                total.append(len(words))
                removed.append(sum(r["words"] for r in runs))
                for r in reversed(runs):
                    del words[r["start"]:r["start"] + r["words"]]
                kept.append(b" ".join(words).decode())
                spans.append(runs)
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                   pa.array(removed, pa.int64()), pa.array(spans, _SPANS)],
                                  names=["doc_id", "text", "n_words", "n_removed", "repeats"])
    return run


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))


def cut_repeats(documents: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words of repeats of ``window`` words or more.

    Returns ``doc_id``, ``text`` (the words left, joined by one space),
    ``n_words``, ``n_removed`` and ``repeats``, the maximal repeats as first
    word and length."""
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    able = documents.where("doc_id is not null and text is not null")
    shared, _ = materialize(able.mapInArrow(_anchors(window), "key long, low long, high long").groupBy("key")
                            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
                            .where("low < high").select("key"), "anchors")
    seeds = documents.sparkSession.sparkContext.broadcast(key_filter(shared, shared.count()))
    repeats = (able.mapInArrow(_extend(seeds, window), _ROWS).repartition("key").mapInArrow(_resolve, _ROWS)
               .groupBy("doc_id").agg(F.collect_list("windows").alias("found")))
    return (documents.join(repeats, "doc_id", "left").select("doc_id", "text", "found")
            .mapInArrow(_cut(window), "doc_id long, text string, n_words long, n_removed long, "
                                      "repeats array<struct<start: long, words: long>>"))


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages cut from all documents, with a digest of what is left."""
    left = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
