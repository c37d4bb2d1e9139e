"""A compact filter of 64-bit keys that tasks can hold in memory.

One bit for each slot of the key space: a key in the filter is always found,
and some others are too, so whatever passes must be checked by a join.  The
size is bounded; with more keys than it can tell apart the filter lets more
rows through, and results stay the same."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import unsigned

LARGEST = 28      # 2^28 bits are 32 MB
_PART = 19        # 2^19 bits are built in one go


class KeyFilter:
    """Holds the bits; broadcast it to tasks."""

    def __init__(self, bits: int, data: np.ndarray):
        self.shift, self.data = np.uint64(64 - bits), data

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> self.shift
        return (self.data[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame, count: int) -> KeyFilter:
    """The filter of column ``key``, a well-mixed hash, of about ``count`` rows."""
    bits = min(LARGEST, max(_PART, (8 * count).bit_length()))

    def fill(group: pa.Table) -> pa.Table:
        slot = unsigned(group["key"].combine_chunks()) >> np.uint64(64 - bits)
        part = np.zeros(1 << _PART, dtype=np.uint8)
        part[(slot & np.uint64((1 << _PART) - 1)).astype(np.int64)] = 1
        return pa.table({"part": pa.array([int(slot[0]) >> _PART], pa.int64()),
                         "bits": [np.packbits(part, bitorder="little").tobytes()]})

    part = F.shiftrightunsigned("key", 64 - bits + _PART) if bits > _PART else F.lit(0).cast("long")
    rows = keys.select("key", part.alias("part")).groupBy("part").applyInArrow(fill, "part long, bits binary").collect()
    data = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for row in rows:
        at = row["part"] << (_PART - 3)
        data[at:at + (1 << (_PART - 3))] = np.frombuffer(row["bits"], dtype=np.uint8)
    return KeyFilter(bits, data)
