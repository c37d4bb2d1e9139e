"""Groups of near-duplicate documents: an exact Jaccard join of word shingles.

Two documents link when their shingle sets share at least 85 % of their union.
The join works on parity sketches.  Every shingle is hashed to one part of a
document's sketch and XORed into it, so sketches differ in no more parts than
the sets differ in shingles.  Linked sets of one size band differ in few
shingles, so by the pigeonhole principle some part of their sketches is equal:
documents that share a part meet.  Unrelated documents meet as well, the more of
them the larger the corpus.  Short outlines of the sets tell most of these apart, and
what is left are candidates.

A part with fewer than two shingles says little and is not used.  That is safe
while a document has few of them; one that has too many adds another sketch
under a new seed, and both documents of a pair that could be missed do so.

Candidates form families.  Families are split into blocks, pairs of blocks are
compared exactly, and only the links that connect documents leave a task, never
all pairs.

A text of fewer than four words is one shingle.  Documents without words are
linked with nothing.  Equal sets are one node throughout, however many copies
there are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .components import connected_components, stars
from .filters import key_filter
from .outlines import close_sets, outlines
from .words import SPACES, alphabet, mix, pack, range_hashes, signed, split_words, text_slices, unsigned

SHINGLE = 4
SHARE = 85                        # per cent of the union
SEEDS = 8
LEAST_BLOCK, LARGEST_BLOCK = 32_000, 2_000_000     # shingles that a block holds
BLOCKS = 8                        # blocks of a family between these sizes
LARGEST_COUNT = 16_384            # sets that a block holds, however short
TILE = 1024                       # sets that are compared with as many others at a time
_WORDS = alphabet(SPACES, lower=True)


class Sets:
    """Distinct shingle hashes of some texts, sorted in each text."""

    def __init__(self, texts: pa.Array, shingle: int):
        words = split_words(texts, _WORDS)
        length = np.diff(words.first)
        count = np.where(length >= shingle, length - shingle + 1, np.minimum(length, 1))
        first = np.concatenate([[0], np.cumsum(count)])
        start = np.repeat(words.first[:-1] - first[:-1], count) + np.arange(first[-1])
        values = range_hashes(words.hash, start, start + np.repeat(np.minimum(length, shingle), count))
        for a, b in zip(first[:-1], first[1:]):
            values[a:b].sort()
        new = np.ones(len(values), dtype=bool)
        new[1:] = values[1:] != values[:-1]
        new[first[:-1][count > 0]] = True
        self.values = values[new]
        self.first = np.concatenate([[0], np.cumsum(new)])[first]
        self.size = np.diff(self.first)
        total = np.zeros(len(self.values) + 1, dtype=np.uint64)
        np.cumsum(mix(self.values), out=total[1:])
        self.node = mix(total[self.first[1:]] - total[self.first[:-1]] + self.size.astype(np.uint64))


class Bands:
    """Size bands, and how many parts the sketches of each have.

    With a share s of the union, a set of n differs from a linked one that is
    not smaller in at most n (1 - s) / s shingles."""

    def __init__(self, share: int):
        self.share, top = share, [1]
        while top[-1] < 1 << 40:
            top.append(max(top[-1] + 1, int(top[-1] * max(1.5, 101 / share))))
        self.top = np.array(top)
        most = self.top * (100 - share) // share
        self.parts = np.where(most > 0, most + 1 + (most + 5 * (most > 1)) // 10, 0)

    def places(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts, the bands in which each may meet a linked one (its own, and
        the one below if sets there can be large enough), and by how many
        shingles a linked one can differ."""
        own, text = np.searchsorted(self.top, size), np.arange(len(size))
        lower = np.flatnonzero((own > 0) & (self.top[own - 1] * 100 >= self.share * size) & (size > 0))
        below = own[lower] - 1
        rest = 100 - self.share
        differ = np.concatenate([size * rest // self.share,
                                 (size[lower] + self.top[below]) * rest // (100 + self.share)])
        text, band = np.concatenate([text, lower]), np.concatenate([own, below])
        used = (self.parts[band] > 0) & (size[text] > 0)
        return text[used], band[used], differ[used]


def sketch_parts(sets: Sets, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts to compare, and the node of each."""
    text, band, differ = bands.places(sets.size)
    keys, nodes = [], []
    for seed in range(SEEDS):
        if not len(text):
            break
        size, parts = sets.size[text], bands.parts[band]
        begin, base = np.cumsum(size) - size, np.cumsum(parts) - parts
        value = mix(sets.values[np.repeat(sets.first[text] - begin, size) + np.arange(size.sum())] + np.uint64(seed))
        part = ((value >> np.uint64(32)) * np.repeat(parts, size).astype(np.uint64)) >> np.uint64(32)
        slot = np.repeat(base, size) + part.astype(np.int64)
        sketch = np.zeros(parts.sum(), dtype=np.uint64)
        np.bitwise_xor.at(sketch, slot, value)
        telling = np.bincount(slot, minlength=len(sketch)) >= 2
        short = parts - differ <= parts - np.add.reduceat(telling.astype(np.int64), base)
        if seed == SEEDS - 1:
            telling |= np.repeat(short, parts)
        owner = np.repeat(np.arange(len(text)), parts)[telling]
        place = (np.flatnonzero(telling) - base[owner]).astype(np.uint64)
        place += (band[owner].astype(np.uint64) << np.uint64(48)) + np.uint64(seed << 56)
        keys.append(mix(sketch[telling] + mix(place + np.uint64(1))))
        nodes.append(sets.node[text[owner]])
        text, band, differ = text[short], band[short], differ[short]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *keys]), np.concatenate([none, *nodes])


def _describe(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = Sets(batch.column(1), shingle)
            node = pa.array(sets.node.view(np.int64), mask=sets.size == 0)
            yield pa.record_batch([batch.column(0), pa.array(sets.size), node, outlines(sets.values, sets.first)],
                                  names=["doc_id", "n_shingles", "node", "outline"])
    return run


def _sketch(shingle: int, share: int):
    """Parts to compare, each once for equal sets of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(share)
        for batch in text_slices(batches, "text"):
            key, node = sketch_parts(Sets(batch.column(0), shingle), bands)
            _, at = np.unique(key + mix(node), return_index=True)
            yield pa.record_batch([signed(key[at]), signed(node[at])], names=["key", "node"])
    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this partition that share a part.  Those that share several
    are one group."""
    columns = [(unsigned(batch.column(0)), unsigned(batch.column(1))) for batch in batches]
    if not columns:
        return
    key, node = (np.concatenate(parts) for parts in zip(*columns))
    del columns
    order = np.argsort(key)
    key, node = key[order], node[order]
    again, shared = key[1:] == key[:-1], np.zeros(len(key), dtype=bool)
    shared[1:] |= again
    shared[:-1] |= again
    key, node = key[shared], node[shared]
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node = key[new], node[new]
    if len(key):
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        group, at = np.unique(np.add.reduceat(mix(node), first), return_index=True)
        group, at = group[count[at] > 1], at[count[at] > 1]
        count, first = count[at], first[at]
        own = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        yield pa.record_batch([signed(np.repeat(group, count)), signed(node[own])], names=["group", "node"])


def _sets(members, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = Sets(batch.column(0), shingle)
            node, at = np.unique(sets.node, return_index=True)
            at = at[members.value(node) & (sets.size[at] > 0)]
            if len(at):
                first = np.concatenate([[0], np.cumsum(sets.size[at])])
                values = sets.values[np.repeat(sets.first[at] - first[:-1], sets.size[at]) + np.arange(first[-1])]
                yield pa.record_batch([signed(sets.node[at]), pack(values, first)], names=["node", "shingles"])
    return run


def linked(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the least set that links lead to, by exact comparison."""
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    if len(sets) <= 12:
        for i in range(len(sets)):
            for j in range(i):
                low, high = sorted((size[i], size[j]))
                if label[i] != label[j] and 100 * low >= share * high:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= share * (low + high - both):
                        label[label == max(label[i], label[j])] = min(label[i], label[j])
        return label
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.lexsort((column, row // TILE))
    row, column = row[order], column[order]
    bounds = np.searchsorted(row // TILE, np.arange(-(-len(sets) // TILE) + 1))
    tiles = [(row[a:b] % TILE, column[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for i in range(len(tiles)):
        for j in range(i + 1):
            x, y = slice(i * TILE, (i + 1) * TILE), slice(j * TILE, (j + 1) * TILE)
            if label[x].min() == max(label[x].max(), label[y].max()) == label[y].min():
                continue     # all connected already
            both = _common(tiles[i], tiles[j], len(size[x]), len(size[y]))
            label = _connect(label, x, y, 100 * both >= share * (size[x, None] + size[None, y] - both))
    return label


def _common(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray], height: int, width: int) -> np.ndarray:
    """How many shingles each set of one tile shares with each of another."""
    both = np.zeros((height, width), dtype=np.float32)
    top = min(int(x[1][-1]), int(y[1][-1])) + 1 if len(x[1]) and len(y[1]) else 0

    def dense(tile: tuple[np.ndarray, np.ndarray], rows: int, begin: int) -> np.ndarray:
        a, b = np.searchsorted(tile[1], [begin, begin + 2048])
        part = np.zeros((rows, 2048), dtype=np.float32)
        part[tile[0][a:b], tile[1][a:b] - begin] = 1
        return part

    for begin in range(0, top, 2048):
        part = dense(x, height, begin)
        both += part @ (part if x is y else dense(y, width, begin)).T
    return both


def _connect(label: np.ndarray, x: slice, y: slice, link: np.ndarray) -> np.ndarray:
    """Labels after joining what the links between two tiles connect."""
    while True:
        apart = link & (label[x, None] != label[None, y])
        found = apart.any(axis=1)
        if not found.any():
            return label
        node, root = stars(label[x][found], label[y][apart.argmax(axis=1)[found]])
        new = np.arange(len(label))
        new[node] = root
        label = new[label]


def _compare(share: int):
    """Rows come sorted by pair of blocks; one pair is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            at = np.array(nodes, dtype=np.int64)
            label = linked(sets, share)
            return pa.record_batch([pa.array(at), pa.array(at[label])], names=["a", "b"])

        for batch in batches:
            for family, x, y, node, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, x, y) != current:
                    if len(nodes) > 1:
                        yield links()
                    current, nodes, sets = (family, x, y), [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        if len(nodes) > 1:
            yield links()
    return run


def near_duplicates(documents: DataFrame, share: int = SHARE, shingle: int = SHINGLE, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, for every document."""
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = documents.select("text")
    described, _ = materialize(documents.mapInArrow(_describe(shingle),
                                                    "doc_id long, n_shingles long, node long, outline binary"), "shingle-sets")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.max("n_shingles").alias("size"))

    groups = (texts.mapInArrow(_sketch(shingle, share), "key long, node long").repartition("key")
              .mapInArrow(_groups, "group long, node long").distinct())
    outlined = described.where("node is not null").select("node", "n_shingles", "outline").dropDuplicates(["node"])
    candidates, _ = materialize(groups.join(outlined, "node").select("group", "node", "n_shingles", "outline")
                                .repartition("group").sortWithinPartitions("group")
                                .mapInArrow(close_sets(share), "a long, b long"), "candidates")
    families, _ = materialize(connected_components(candidates).join(nodes, "node")
                              .select("node", "size", F.col("component").alias("family")), "families")

    members = documents.sparkSession.sparkContext.broadcast(
        key_filter(families.select(F.col("node").alias("key")), families.count()))
    sets = texts.mapInArrow(_sets(members, shingle), "node long, shingles binary").dropDuplicates(["node"])
    room = F.least(F.greatest(F.col("total") / BLOCKS, F.lit(LEAST_BLOCK)), F.lit(LARGEST_BLOCK))
    blocks = families.groupBy("family").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("sets")).select(
        "family", F.ceil(F.greatest(F.col("total") / room, F.col("sets") / LARGEST_COUNT)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    pairs = (families.join(blocks, "family").select("node", "family", own.alias("own"), "blocks")
             .join(sets, "node")
             .select("family", "own", "node", "shingles", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select("family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node",
                     "shingles"))
    links, _ = materialize(pairs.repartition("family", "x", "y").sortWithinPartitions("family", "x", "y")
                           .mapInArrow(_compare(share), "a long, b long"), "links")

    groups = (nodes.join(connected_components(links), "node", "left")
              .select("node", "low", F.coalesce("component", "node").alias("group")))
    least = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    return (described.join(groups.join(least, "group").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
