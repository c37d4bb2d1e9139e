"""Find benchmark texts inside training documents, and cut them out.

A benchmark item is searched as all its windows of ten consecutive words; a
shorter item is one window.  Words are compared without punctuation and with
A-Z in lower case.

Each shard of documents gets an FM-index over its words, all windows are
searched backwards at once, and the places found are merged into spans.  Only
stretches made of benchmark words that are long enough for some window enter
the index, since nothing can be found elsewhere.

Benchmarks are small next to the corpus.  A large one is searched in blocks of
bounded size, one pass over the documents for each.  Documents and items
without words match nothing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .fm_index import FMIndex
from .words import alphabet, buffer, carry, split_words, text_slices

WINDOW = 10
BLOCK = 4 << 20        # bytes of benchmark text that tasks hold at a time
SHARD = 2 << 20        # bytes of document text under one index
_WORDS = alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
_FOUND = "doc_id long, text string, n_words long, spans array<struct<start: long, words: long>>, items array<string>"


class Phrases(NamedTuple):
    """Windows of a benchmark by length, as numbers of words in ``words``
    (from 1 on), and the items that hold each window."""

    words: np.ndarray
    windows: dict[int, tuple[np.ndarray, list[list[str]]]]


def phrases(items: list[tuple[object, str]], window: int = WINDOW) -> Phrases:
    """The windows of (id, text) pairs; an item without id marks words only."""
    words = split_words(pa.array([text for _, text in items], pa.string()), _WORDS)
    known = np.unique(words.hash)
    number = np.searchsorted(known, words.hash) + 1
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for (name, _), a, b in zip(items, words.first[:-1], words.first[1:]):
        size = min(window, b - a)
        for at in range(a, b - size + 1) if size else ():
            found[int(size)][tuple(number[at:at + size].tolist())].add(name)
    return Phrases(known, {size: (np.array(list(group)), [sorted(str(x) for x in names if x is not None)
                                                          for names in group.values()])
                           for size, group in found.items()})


def occurrences(texts: pa.Array, search: Phrases):
    """Words of the texts, and the places of all windows: first word, length,
    and the window's items."""
    words = split_words(texts, _WORDS)
    at = np.minimum(np.searchsorted(search.words, words.hash), max(0, len(search.words) - 1))
    inside = search.words[at] == words.hash if len(search.words) else np.zeros(len(at), dtype=bool)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    run = np.concatenate([[True], (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]), [True]]) if len(at) else at
    edge = np.flatnonzero(run)
    start, length = edge[:-1], np.diff(edge)
    keep = inside[start] & (length >= min(search.windows, default=1)) if len(at) else np.zeros(0, dtype=bool)
    start, length = start[keep], length[keep]
    if not len(start) or not search.windows:
        return words, []
    first = np.cumsum(length + 1) - length - 1
    origin = np.repeat(start - first, length + 1) + np.arange((length + 1).sum())
    symbols = at[np.minimum(origin, len(at) - 1)] + 1
    symbols[first + length] = 0
    index, found = FMIndex(symbols, len(search.words)), []
    for size, (patterns, names) in search.windows.items():
        low, high = index.search(patterns)
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        found.append((origin[index.locate(rows)], size, np.repeat(np.arange(len(patterns)), count), names))
    return words, found


def _find(search, cut: bool, again: bool):
    """One block of the benchmark against all documents.  Spans and items of
    earlier blocks come along and are merged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SHARD):
            texts = batch.column(1)
            words, found = occurrences(texts, search.value)
            edges = np.zeros(len(words.start) + 1, dtype=np.int64)
            items: dict[int, set] = defaultdict(set)
            for place, size, pattern, names in found:
                np.add.at(edges, place, 1)
                np.add.at(edges, place + size, -1)
                owner = np.searchsorted(words.first, place, side="right") - 1
                for text, number in np.unique(np.stack([owner, pattern], axis=1), axis=0).tolist():
                    items[text].update(names[number])
            if again:
                for i, (spans, old) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                    for span in spans:
                        edges[words.first[i] + span["start"]] += 1
                        edges[words.first[i] + span["start"] + span["words"]] -= 1
                    items[i].update(old)
            hit = np.cumsum(edges)[:-1] > 0
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            cuts: dict[int, list] = defaultdict(list)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            edge = np.flatnonzero(np.concatenate(
                [[True], (text[1:] != text[:-1]) | (hit[1:] != hit[:-1]), [True]])) if len(hit) else np.zeros(1, int)
            for a, b in zip(edge[:-1], edge[1:]):
                if hit[a]:
                    spans[text[a]].append({"start": int(a - words.first[text[a]]), "words": int(b - a)})
                    cuts[int(text[a])].append((int(words.start[a]), int(words.end[b - 1])))
            if cut and cuts:
                texts = _without(texts, cuts)
            more = batch.schema.names[5 if again else 2:]
            yield pa.record_batch([batch.column(0), texts, pa.array(np.diff(words.first)), pa.array(spans, _SPANS),
                                   pa.array([sorted(items[i]) for i in range(batch.num_rows)], pa.list_(pa.string())),
                                   *map(batch.column, more)],
                                  names=["doc_id", "text", "n_words", "spans", "items", *more])
    return run


def _without(texts: pa.Array, cuts: dict[int, list]) -> pa.Array:
    data, bounds = buffer(texts)
    out = texts.to_pylist()
    for i, ranges in cuts.items():
        at, left = int(bounds[i]), []
        for start, end in ranges:
            left.append(data[at:start].tobytes())
            at = end
        out[i] = b"".join([*left, data[at:bounds[i + 1]].tobytes()]).decode()
    return pa.array(out, pa.string())


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, cut: bool = False,
                   doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                   keep: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """For every document ``n_words``, the merged ``spans`` of words inside
    benchmark windows, and the ``items`` found, sorted as strings.  ``text`` is
    whole, or without the spans if ``cut``; the columns ``keep`` come along."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block))
    out = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    schema = carry(documents, keep, _FOUND)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        search = spark.sparkContext.broadcast(phrases([(r["item"], r["text"]) for r in rows], window))
        last = number == blocks - 1
        out = out.mapInArrow(_find(search, cut and last, number > 0), schema)
        if not last:
            out, _ = materialize(out, "benchmark-found")
    return out


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_benchmark(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
