"""Words of whole Arrow text columns, found and hashed with array operations.

A text column is one long byte buffer, so word boundaries, word hashes and
hashes of word sequences come from a few passes over arrays instead of a loop
over words.  Hashes are 64-bit polynomials taken from prefix sums, and are the
same in every process."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SPACES = b" \t\n\v\f\r"


class Alphabet(NamedTuple):
    """What each byte becomes before comparison, and which bytes form words."""

    fold: np.ndarray
    word: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z."""
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[ord("A"):ord("Z") + 1] += 32
    word = np.ones(256, dtype=bool)
    word[list(separators)] = False
    return Alphabet(fold, word & word[fold])


class Words(NamedTuple):
    """Byte ranges of the words of some texts; text ``i`` has the words from
    ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if size > len(_POWERS[0]):
        for i, base in enumerate((_BASE, pow(_BASE, -1, _MASK + 1))):
            _POWERS[i] = np.full(size + size // 8, base, dtype=np.uint64)
            _POWERS[i][0] = 1
            np.multiply.accumulate(_POWERS[i], out=_POWERS[i])
    return _POWERS


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every subsequence ``values[start:end]``, in the order given."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (none if too few)."""
    start = np.arange(max(0, len(words) - length + 1))
    return range_hashes(words, start, start + length)


def complete(first: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next ``length`` words all lie in their own text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and where each text begins;
    the last entry is the end."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds * 0
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every byte range."""
    return range_hashes(_byte_codes()[data], start, end)


def split_words(texts: pa.Array, kind: Alphabet) -> Words:
    """The words of every text, with their hashes."""
    data, bounds = buffer(texts)
    inside = kind.word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, bounds), byte_hashes(kind.fold[data], start, end))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, nulls of that
    column made empty, so that arrays over the bytes stay small.  A longer text
    comes alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = batch.column(at)
        if texts.null_count:
            texts = texts.fill_null("")
            batch = batch.set_column(at, column, texts)
        bounds, begin = buffer(texts)[1], 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, side="right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop


def carry(documents: DataFrame, names: Sequence[str], own: str) -> str:
    """Schema of an operator's ``own`` columns and those that come along."""
    return ", ".join([own, *(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in names)])


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as Spark's signed longs."""
    return pa.array(values.view(np.int64))


def unsigned(column: pa.Array) -> np.ndarray:
    """Spark's longs as hashes again."""
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def pack(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value for each range ``first[i]:first[i + 1]`` of an array."""
    if values.nbytes >= 1 << 31:
        raise ValueError("too much for one binary column")
    return pa.Array.from_buffers(pa.binary(), len(first) - 1,
                                 [None, pa.py_buffer((first * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
