"""Token ids of whole text columns.

For tokenizers that ignore case and never join text across white space, or a
word with the comma or full stop that ends it.  A batch is split into such
words, each distinct word is encoded once, and texts are put together from the
words' ids by array look-ups."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACES, buffer, text_slices

END_ID = 1                 # closes every document
REMEMBERED = 400_000       # words whose ids a worker keeps between batches
_SLICE = 4 << 20


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(SPACES)] = True


def separate(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space before each final comma or
    full stop of a word: the same tokens from fewer distinct words."""
    data, bounds = buffer(texts)
    if not len(data):
        return texts
    after = np.append(data[1:], np.uint8(32))
    after[bounds[1:][np.diff(bounds) > 0] - 1] = 32
    ends = np.flatnonzero(((data == ord(",")) | (data == ord("."))) & _SPACE[after])
    ends = ends[_PLAIN[data[ends - 1]] & ~np.isin(ends, bounds)]
    if b"<|" not in data.tobytes():     # special tokens are spelled in lower case
        # A letter before a combining mark may be composed with it first.
        data = data + ((data - np.uint8(65) < 26) & (after < 128)).view(np.uint8) * np.uint8(32)
    bounds = (bounds + np.searchsorted(ends, bounds)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds),
                                                           pa.py_buffer(np.insert(data, ends, 32))])


class Encoder:
    """A tokenizer with a bounded memory of words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int32)

    def encode(self, texts: pa.Array, end: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, ``end`` after each, and where each
        text begins."""
        split = pc.ascii_split_whitespace(separate(texts))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        number = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        new = np.flatnonzero(number < 0)
        missing = [words[i] for i in new.tolist()]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))])
        first = np.concatenate([self.first, self.first[-1] + np.cumsum(size, dtype=np.int32)])
        number[new] = len(self.first) - 1 + np.arange(len(new))
        room = max(0, REMEMBERED - len(self.words))
        if room and missing:
            self.words.update(zip(missing[:room], number[new[:room]].tolist()))
            self.first = first[:len(self.words) + 1]
            self.ids = ids[:self.first[-1]]
        word = number[coded.indices.to_numpy()]
        begin, count = first[word], first[word + 1] - first[word]
        to = np.concatenate([[0], np.cumsum(count)])
        out = ids[np.repeat(begin - to[:-1].astype(np.int32), count) + np.arange(to[-1], dtype=np.int32)]
        bounds = to[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(out, bounds[1:], end), bounds + np.arange(len(bounds))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker."""
    return Encoder(path)


def shrink(ids: np.ndarray) -> bytes:
    """Ids for storage between steps."""
    return pa.compress(ids.astype(np.uint32 if ids.max(initial=0) >> 16 else np.uint16).tobytes(), "zstd", asbytes=True)


def grow(data: bytes, count: int, wide: bool) -> np.ndarray:
    """The ids that ``shrink`` stored."""
    kind = np.dtype(np.uint32 if wide else np.uint16)
    return np.frombuffer(pa.decompress(data, count * kind.itemsize, "zstd"), dtype=kind)


def tokenize(documents: DataFrame, path: str, extra=None, extra_schema: str = "", doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``row`` (unique), ``doc_id``, ``n_tokens``, ``wide`` and ``ids`` as
    ``shrink`` stores them, an end id included; texts that are null or empty
    have that id only.  ``extra(ids, bounds)`` may add columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", _SLICE):
            ids, bounds = encoder(path).encode(batch.column(2))
            own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(bounds)),
                       pa.array([bool(x.max(initial=0) >> 16) for x in own]), pa.array(map(shrink, own), pa.binary())]
            more = extra(ids, bounds) if extra else {}
            yield pa.record_batch([*columns, *more.values()],
                                  names=["row", "doc_id", "n_tokens", "wide", "ids", *more])
    return documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                            F.col(text).alias("text")).mapInArrow(
        run, "row long, doc_id long, n_tokens long, wide boolean, ids binary" + extra_schema)
