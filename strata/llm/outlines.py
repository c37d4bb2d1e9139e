"""Short outlines of sets that bound how much two sets differ.

Every member flips one bit of its set's outline.  Two outlines therefore differ in
no more bits than the sets differ in members: a pair that differs in more can
be left out without looking at the sets.  An outline has at least twice as many bits
as its set has members, and a power of two of words, so that a longer one folds
onto a shorter one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .components import stars
from .words import buffer, mix, pack, signed, unsigned

LARGEST_GROUP = 16_384     # sets that are compared pair by pair; those of a larger group all count as close
PAIRS = 1 << 17            # pairs that are compared at a time


def outlines(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One outline for each range ``first[i]:first[i + 1]`` of distinct hashes."""
    size = np.diff(first)
    words = 1 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(words)])
    bit = mix(values) & np.repeat(words * 64 - 1, size).astype(np.uint64)
    flips = np.bincount(np.repeat(begin[:-1] * 64, size) + bit.astype(np.int64), minlength=begin[-1] * 64) & 1
    return pack(np.packbits(flips.astype(np.uint8), bitorder="little").view(np.uint64), begin)


def _folded(data: np.ndarray, begin: np.ndarray, words: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length, all outlines of at least that length folded to it, and the
    row of each."""
    levels, rows, folded = {}, np.zeros(0, dtype=np.int64), None
    for length in np.unique(words)[::-1].tolist():
        own = np.flatnonzero(words == length)
        part = data[begin[own][:, None] + np.arange(length)]
        if folded is not None:
            longer = np.bitwise_xor.reduce(folded.reshape(len(rows), -1, length), axis=1)
            part = np.concatenate([longer, part])
        rows, folded = np.concatenate([rows, own]), part
        at = np.zeros(len(words), dtype=np.int64)
        at[rows] = np.arange(len(rows))
        levels[length] = folded, at
    return levels


def close_pairs(group: np.ndarray, size: np.ndarray, outline: pa.Array, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one group whose sets may have ``share`` per cent of their union in
    common.  Rows come sorted by group."""
    data, bounds = buffer(outline)
    words = np.diff(bounds) // 8
    levels = _folded(np.frombuffer(data.tobytes(), dtype=np.uint64), bounds[:-1] // 8, words)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    count = np.diff(np.append(first, len(group)))
    row = np.arange(len(group))
    large = np.repeat(count > LARGEST_GROUP, count)
    after = np.where(large, 0, np.repeat(first + count, count) - row - 1)
    head = np.repeat(first, count)
    found = [(head[large & (head != row)], row[large & (head != row)])]
    total = np.concatenate([[0], np.cumsum(after)])
    begin = 0
    while begin < len(row):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS, side="right")) - 1)
        a = np.repeat(row[begin:end], after[begin:end])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[begin:end] - total[begin], after[begin:end])
        fit = 100 * np.minimum(size[a], size[b]) >= share * np.maximum(size[a], size[b])
        a, b = a[fit], b[fit]
        length = np.minimum(words[a], words[b])
        for own in np.unique(length).tolist():
            x, y = a[length == own], b[length == own]
            folded, at = levels[own]
            apart = np.bitwise_count(folded[at[x]] ^ folded[at[y]]).sum(axis=1, dtype=np.int64)
            close = apart * (100 + share) <= (100 - share) * (size[x] + size[y])
            found.append((x[close], y[close]))
        begin = end
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_sets(share: int):
    """Links between close sets of each ``group``, from rows sorted by group."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        group, node, size, outline = (column.combine_chunks() for column in rows.columns)
        node = unsigned(node)
        a, b = close_pairs(unsigned(group), size.to_numpy(), outline, share)
        a, b = stars(node[a], node[b])
        return pa.record_batch([signed(a), signed(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None     # the last group may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            group = rows["group"].to_numpy()
            cut = int(np.argmax(group == group[-1])) if len(group) else 0
            if cut:
                yield links(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None and held.num_rows:
            yield links(held)
    return run
