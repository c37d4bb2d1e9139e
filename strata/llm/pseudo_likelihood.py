"""Score documents by masked pseudo-likelihood.

A small network hides one word at a time and predicts it from the two words on
either side.  A document's score is the sum of the log-probabilities of all its
words.

The vocabulary is counted over the whole corpus and grows with it: every word
used often enough has a number.  Digits of a number are predicted one after the
other, so the output layers stay small.  The most frequent words have two.  The
others have a class of two digits and then a place in it, of as many digits as
the vocabulary needs; there the network shifts shares known from the counts.
Words that are not in the vocabulary have one class and are then spelled, each
byte given the one before.  So every word has a probability of its own.

Every task trains its own copy of the network on its share of all documents,
from the same start; copies are averaged by the words they saw.  Words past the
edge of a text are one padding number.  Texts without words score 0."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACES, alphabet, buffer, signed, split_words, text_slices

DIGIT = 32                      # numbers are below DIGIT squared
CLASSES = 62                    # classes of less frequent words; one for spelled words and one for padding follow
MIN_USES = 20                   # words used less often are spelled
LEVELS = 5                      # digits of a place in a class, at most
REACH = 2
HIDDEN = 24
STEP = 4096                     # words in a training step
RATE = 0.1
PIECES = 64                     # the weights travel in this many pieces, and the byte pairs in one more
_PAD = DIGIT * DIGIT - 1
_SPELLED = _PAD - 1
FREQUENT = _SPELLED - CLASSES
_WORDS = alphabet(SPACES, lower=True)
#: Weights by name: one table per neighbour, then what predicts each digit.
SHAPES = {"near": (2 * REACH, DIGIT * DIGIT, HIDDEN), "bias": (HIDDEN,), "first": (HIDDEN, DIGIT), "first_bias": (DIGIT,),
          "after": (DIGIT, HIDDEN), "second": (HIDDEN, DIGIT), "second_bias": (DIGIT, DIGIT),
          "above": (LEVELS, DIGIT, HIDDEN), "place": (LEVELS, HIDDEN, DIGIT)}
SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())


class Vocabulary:
    """Numbers for word hashes, and how often the words of each class are used."""

    def __init__(self, words: np.ndarray, uses: np.ndarray):
        ranks = np.lexsort((words, -uses))
        rest = uses[ranks[FREQUENT:]]
        order = np.argsort(words[ranks])
        self.words, self.ranks = words[ranks][order], order.astype(np.int32)
        self.shares: list[np.ndarray] = []     # by level, the last digit first: log uses of the digits at one place
        counts = np.zeros((-(-len(rest) // CLASSES), CLASSES))
        counts.reshape(-1)[:len(rest)] = rest
        counts = counts.T
        while len(rest) and (not self.shares or counts.shape[1] > 1):
            counts = np.pad(counts, ((0, 0), (0, -counts.shape[1] % DIGIT))).reshape(-1, DIGIT)
            self.shares.append(np.log(np.maximum(counts, 1e-30)).astype(np.float32))
            counts = counts.sum(axis=1).reshape(CLASSES, -1)

    def numbers_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first two digits as one number, and the place in a class (-1 if
        the number says all)."""
        rank = np.full(len(words), -1, dtype=np.int32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            rank = np.where(self.words[at] == words, self.ranks[at], rank)
        place, own = np.divmod(rank - FREQUENT, CLASSES)
        number = np.where(rank < FREQUENT, rank, FREQUENT + own)
        return np.where(rank < 0, _SPELLED, number).astype(np.int32), np.where(rank < FREQUENT, -1, place)


class Text(NamedTuple):
    """Word numbers with padding between texts, places in classes, where the
    words stand, the bounds of each text's words, and the spelled words: which
    they are, their pairs of neighbouring bytes, and where each one's begin."""

    numbers: np.ndarray
    places: np.ndarray
    at: np.ndarray
    first: np.ndarray
    spelled: np.ndarray
    pairs: np.ndarray
    begin: np.ndarray


def padded(texts: pa.Array, vocabulary: Vocabulary) -> Text:
    words = split_words(texts, _WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    at = np.arange(len(text)) + REACH * (text + 1)
    numbers = np.full(len(text) + REACH * (len(texts) + 1), _PAD, dtype=np.int32)
    places = np.full(len(numbers), -1, dtype=np.int32)
    numbers[at], places[at] = vocabulary.numbers_of(words.hash)
    spelled = np.flatnonzero(numbers[at] == _SPELLED)
    return Text(numbers, places, at, words.first, spelled,
                *byte_pairs(_WORDS.fold[buffer(texts)[0]], words.start[spelled], words.end[spelled]))


def byte_pairs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of some words with the one before, and where each word's pairs
    begin.  A space stands before and after a word."""
    size = end - start + 1
    begin = np.cumsum(size) - size
    byte = np.append(data, 32)[np.repeat(start - begin, size) + np.arange(size.sum())].astype(np.int32)
    byte[begin + size - 1] = 32
    before = np.concatenate([[32], byte[:-1]])[:len(byte)]     # the word before ends with a space
    return before * 256 + byte, begin


def spelling_costs(pairs: np.ndarray) -> np.ndarray:
    """Log-probability of each byte after another, from how often they meet."""
    table = np.maximum(pairs.reshape(256, 256), 1e-9)
    return np.log(table / table.sum(axis=1, keepdims=True)).reshape(-1)


def split_weights(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights by name, as views of one array."""
    out, begin = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name], begin = flat[begin:begin + size].reshape(shape), begin + size
    return out


def first_weights() -> np.ndarray:
    flat = np.random.default_rng(0).normal(0, 0.1, SIZE).astype(np.float32)
    for name in ("bias", "first_bias", "second_bias"):
        split_weights(flat)[name][...] = 0
    return flat


def _softmax(values: np.ndarray) -> np.ndarray:
    np.exp(values - values.max(axis=1, keepdims=True), out=values)
    values /= values.sum(axis=1, keepdims=True)
    return values


def _forward(w: dict[str, np.ndarray], numbers: np.ndarray, at: np.ndarray):
    hidden = np.tile(w["bias"], (len(at), 1))
    for i, offset in enumerate((-2, -1, 1, 2)):
        hidden += w["near"][i][numbers[at + offset]]
    np.tanh(hidden, out=hidden)
    high, low = np.divmod(numbers[at], DIGIT)
    one = _softmax(hidden @ w["first"] + w["first_bias"])
    informed = hidden * (1 + w["after"][high])
    two = _softmax(informed @ w["second"] + w["second_bias"][high])
    return hidden, informed, high, low, one, two


def _places(w: dict[str, np.ndarray], hidden: np.ndarray, own: np.ndarray, place: np.ndarray,
            shares: list[np.ndarray]) -> Iterator[tuple]:
    """For each digit of places in classes: its level, the digit above, the
    digit, what predicts it, and the probabilities."""
    above = np.zeros(len(place), dtype=np.int32)
    for level in reversed(range(len(shares))):
        group, digit = np.divmod(place // DIGIT ** level, DIGIT)
        informed = hidden * (1 + w["above"][level][above])
        known = shares[level][own * (len(shares[level]) // CLASSES) + group]
        yield level, above, digit, informed, _softmax(informed @ w["place"][level] + known)
        above = digit


def log_probabilities(w: dict[str, np.ndarray], numbers: np.ndarray, at: np.ndarray, places: np.ndarray | None = None,
                      shares: Sequence[np.ndarray] = ()) -> np.ndarray:
    """Of each word that stands at a position, given its neighbours."""
    hidden, _, high, low, one, two = _forward(w, numbers, at)
    row = np.arange(len(at))
    out = np.log(one[row, high] * two[row, low] + 1e-30)
    if shares:
        inner = np.flatnonzero(places[at] >= 0)
        for _, _, digit, _, chance in _places(w, hidden[inner], numbers[at[inner]] - FREQUENT, places[at[inner]], shares):
            out[inner] += np.log(chance[np.arange(len(inner)), digit] + 1e-30)
    return out


def gradients(w: dict[str, np.ndarray], numbers: np.ndarray, at: np.ndarray, places: np.ndarray | None = None,
              shares: Sequence[np.ndarray] = ()) -> np.ndarray:
    """Of the mean cost of the words at some positions."""
    hidden, informed, high, low, one, two = _forward(w, numbers, at)
    row, flat = np.arange(len(at)), np.zeros(SIZE, dtype=np.float32)
    g = split_weights(flat)
    one[row, high] -= 1
    two[row, low] -= 1
    one /= len(at)
    two /= len(at)
    g["first"][...], g["first_bias"][...] = hidden.T @ one, one.sum(axis=0)
    g["second"][...] = informed.T @ two
    _add_rows(g["second_bias"], high, two)
    back = two @ w["second"].T
    _add_rows(g["after"], high, back * hidden)
    back = back * (1 + w["after"][high]) + one @ w["first"].T
    inner = np.flatnonzero(places[at] >= 0) if shares else row[:0]
    if len(inner):
        own = hidden[inner]
        for level, above, digit, informed, chance in _places(w, own, numbers[at[inner]] - FREQUENT, places[at[inner]], shares):
            chance[np.arange(len(inner)), digit] -= 1
            chance /= len(at)
            g["place"][level] = informed.T @ chance
            slope = chance @ w["place"][level].T
            _add_rows(g["above"][level], above, slope * own)
            back[inner] += slope * (1 + w["above"][level][above])
    back *= 1 - hidden * hidden
    g["bias"][...] = back.sum(axis=0)
    for i, offset in enumerate((-2, -1, 1, 2)):
        _add_rows(g["near"][i], numbers[at + offset], back)
    return flat


def _add_rows(table: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(row.astype(np.int16), kind="stable")
    row = row[order]
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    table[row[first]] += np.add.reduceat(values[order], first, axis=0)


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        flat, seen, words = flat.copy(), np.full(SIZE, 1e-6, dtype=np.float32), 0
        pairs = np.zeros(1 << 16)
        w = split_weights(flat)
        for batch in text_slices(batches, "text"):
            text = padded(batch.column(0), vocabulary)
            pairs += np.bincount(text.pairs, minlength=len(pairs))
            at = np.random.default_rng(len(text.at)).permutation(text.at)
            for begin in range(0, len(at), STEP):
                g = gradients(w, text.numbers, at[begin:begin + STEP], text.places, vocabulary.shares)
                seen += g * g
                flat -= RATE * g / np.sqrt(seen)
            words += len(at)
        if words:
            pieces = [part.astype("<f8") * words for part in np.array_split(flat, PIECES)] + [pairs.astype("<f8")]
            yield pa.record_batch({"piece": pa.array(np.arange(PIECES + 1)), "words": pa.array(np.full(PIECES + 1, words)),
                                   "weights": pa.array([part.tobytes() for part in pieces])})
    return run


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, list] = {}
    for batch in batches:
        for piece, words, weights in zip(*(c.to_pylist() for c in batch.columns)):
            own = total.setdefault(piece, [0, 0.0])
            own[0], own[1] = own[0] + words, own[1] + np.frombuffer(weights, dtype="<f8")
    yield pa.record_batch([pa.array(total, pa.int64()), pa.array([own[0] for own in total.values()], pa.int64()),
                           pa.array([own[1].tobytes() for own in total.values()], pa.binary())],
                          names=["piece", "words", "weights"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words, uses = np.unique(split_words(batch.column(0), _WORDS).hash, return_counts=True)
        yield pa.record_batch({"word": signed(words), "uses": pa.array(uses)})


def train(documents: DataFrame, text: str = "text", min_uses: int = MIN_USES) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The vocabulary, the averaged network and the spelling costs of all documents."""
    texts = documents.select(F.col(text).alias("text"))
    spark = documents.sparkSession
    counted = (texts.mapInArrow(_word_counts, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
               .where(F.col("uses") >= min_uses).toArrow().combine_chunks())
    vocabulary = Vocabulary(counted["word"].to_numpy().view(np.uint64), counted["uses"].to_numpy())
    start = first_weights()
    schema = "piece long, words long, weights binary"
    copies = texts.mapInArrow(_train(spark.sparkContext.broadcast((vocabulary, start))), schema)
    pieces = copies.repartition("piece").mapInArrow(_sum, schema).collect()     # the size of one network
    total = {row["piece"]: np.frombuffer(row["weights"], dtype="<f8") for row in pieces}
    costs = spelling_costs(total.get(PIECES, np.zeros(1 << 16)))
    if not total:
        return vocabulary, start, costs
    return vocabulary, (np.concatenate([total[i] for i in range(PIECES)]) / pieces[0]["words"]).astype(np.float32), costs


def score(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_uses: int = MIN_USES) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and
    ``per_word``, its mean (null without words)."""
    model = documents.sparkSession.sparkContext.broadcast(train(documents, text, min_uses))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat, costs = model.value
        w = split_weights(flat)
        for batch in text_slices(batches, "text"):
            text = padded(batch.column(1), vocabulary)
            total = np.zeros(len(text.at) + 1)
            for begin in range(0, len(text.at), STEP):
                total[begin + 1:begin + STEP + 1] = log_probabilities(w, text.numbers, text.at[begin:begin + STEP],
                                                                      text.places, vocabulary.shares)
            if len(text.spelled):
                total[text.spelled + 1] += np.add.reduceat(costs[text.pairs], text.begin)
            total = np.cumsum(total)[text.first]
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(np.diff(text.first)),
                                   "log_likelihood": pa.array(np.diff(total))})
    return (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document."""
    return score(spark.read.parquet(f"{folder}/documents.parquet"))
