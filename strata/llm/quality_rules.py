"""Keep documents whose statistics look like those of good text.

Every whole text gets counts of words, symbols, repeated lines and repeated
word windows.  Fixed limits reject texts that are short or mostly repetition.
The rest is judged by gradient-boosted trees over ratios of these counts, fitted
on labelled documents.  More symbols, repeated lines or repeated windows never
speak for a document, whatever the labels say.

Texts that are null or hold no word have zeros throughout and are rejected.  A
document repeated under one id is judged once for each row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .boosted_trees import Trees, fit
from .line_dedup import split_lines
from .words import SPACES, alphabet, buffer, byte_hashes, complete, mix, range_hashes, split_words, text_slices

LABELLED = 20_000     # documents that the trees are fitted on, about
LEAST = 0.5           # chance of being good that a document needs
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
_WORDS = alphabet(SPACES, lower=False)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals",
          "n_digits", "n_marks"]


def _later(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occurred before in the same text, and which occur again."""
    both = mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    before, again = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    before[order[1:]], again[order[:-1]] = same, same
    return before, again


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text.

    A repeated line holds a word and equals an earlier line.  Repeated words lie
    in a window of three words that the text holds twice."""
    data, bounds = buffer(texts)
    number = np.arange(len(texts))

    def per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[first])

    def of_bytes(wanted: bytes) -> np.ndarray:
        table = np.zeros(256, dtype=bool)
        table[list(wanted)] = True
        return per_text(table[data], bounds)

    words, lines = split_words(texts, _WORDS), split_lines(texts)
    text = np.repeat(number, np.diff(words.first))
    at = complete(words.first, WINDOW)
    before, again = _later(text[at], range_hashes(words.hash, at, at + WINDOW))
    repeated = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(repeated, at[before | again], 1)
    np.add.at(repeated, at[before | again] + WINDOW, -1)
    solid = ~lines.blank
    line_text = np.repeat(number, np.diff(lines.first))
    again_line = np.zeros(len(solid), dtype=bool)
    again_line[solid] = _later(line_text[solid], byte_hashes(data, lines.start, lines.end)[solid])[0]
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(_WORDS.word[data] & (data & 0xC0 != 0x80), bounds),     # no continuation bytes
        "n_symbols": of_bytes(SYMBOLS), "n_dup_lines": per_text(again_line, lines.first),
        "n_repeat_words": per_text(np.cumsum(repeated)[:-1] > 0, words.first), "n_lines": per_text(solid, lines.first),
        "n_distinct": per_text(~_later(text, words.hash)[0], words.first), "n_capitals": of_bytes(bytes(range(65, 91))),
        "n_digits": of_bytes(bytes(range(48, 58))), "n_marks": of_bytes(b"!\"'(),-./:;?[]_{}~")}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        yield pa.record_batch({"doc_id": batch.column(0)} | {
            name: pa.array(count.astype(np.int64)) for name, count in text_counts(batch.column(1)).items()})


def document_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document."""
    return documents.select("doc_id", "text").mapInArrow(
        _count, ", ".join(["doc_id long", *(f"{name} long" for name in COUNTS)]))


# What the trees see, and how a larger value may change the prediction.
DIRECTIONS = {"length": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
              "words a line": 0, "distinct words": 0, "capitals": 0, "digits": 0, "marks": 0}


def ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of features for each document, in the order of ``DIRECTIONS``."""
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    lines = np.maximum(counts["n_lines"], 1)
    return np.stack([np.log(words), counts["word_chars"] / words, counts["n_symbols"] / words,
                     counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words, np.log(words / lines),
                     counts["n_distinct"] / words, counts["n_capitals"] / chars, counts["n_digits"] / chars,
                     counts["n_marks"] / words], 1)


def base_failed() -> F.Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_trees(counts: DataFrame, labels: DataFrame, limit: int = LABELLED) -> Trees:
    """Trees that tell ``quality`` 1 from 0, from about ``limit`` labelled documents
    that keep to the fixed limits, or all if there are fewer."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = counts.where(~base_failed()).join(known, "doc_id")
    total = rows.count()
    if total > limit:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (limit << 30) // total)
    rows = rows.toPandas()
    return fit(ratios({name: rows[name].to_numpy() for name in COUNTS}), rows["quality"].to_numpy(dtype=np.float64),
               list(DIRECTIONS.values()))


def judge(documents: DataFrame, labels: DataFrame, limit: int = LABELLED, least: float = LEAST) -> DataFrame:
    """Every document's ``COUNTS``, ``base_failed``, ``chance`` of being good by the
    trees, and ``kept``.  Without labels of both kinds, the fixed limits decide alone."""
    counts, _ = materialize(document_counts(documents), "document-counts")
    trees = fit_trees(counts, labels, limit)

    @F.arrow_udf("double")
    def chance(*columns: pa.Array) -> pa.Array:
        rows = ratios({name: column.to_numpy(zero_copy_only=False) for name, column in zip(COUNTS, columns)})
        return pa.array(1 / (1 + np.exp(-trees.log_odds(rows))))

    return counts.withColumns({"base_failed": base_failed(), "chance": chance(*COUNTS)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("chance") >= least))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it is kept."""
    return judge(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
