"""Quality rules, resampling and whitening against plain Python, on small tables
made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.boosted_trees import fit
from strata.llm.importance import joined_crc, resample
from strata.llm.quality_rules import DIRECTIONS, judge
from strata.llm.spectrum import add_rows, empty, merge
from strata.llm.whitening import OUT, deviations, whiten

SPACES = " \t\n\r\v\f"
random.seed(5)
NAMES = ["the", "The", "a", "b1", "ünï", "日本", "x.", "y,z", "#", "$5", "\x00", "\x01", "don't"]
TEXTS = [None, "", " ", "\n\n", "one", "a b c a b c a b c", "same line\nsame line\n same line\n\n\nsame line", "#*$%&|<>" * 9,
         "w" * 700 + " short " + "w" * 700, "é" * 301 + "-" + "é" * 301, "long " * 20_000,
         *(" ".join(random.choices(NAMES, k=random.choice([2, 19, 20, 21, 60, 200]))) for _ in range(60)),
         *("\n".join(random.choices(["menu item", "ab cd ef", "x", " "], k=30)) for _ in range(5))]
SCHEMA = "doc_id long, text string, n_words string, score string"     # the last two clash with results


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*TEXTS, *TEXTS[-3:]])], SCHEMA).repartition(5)


def test_document_counts(spark, documents):
    got = {r["doc_id"]: r for r in judge(documents, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = [w for w in re.split(f"[{SPACES}]+", text) if w]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        uses, repeated = Counter(windows), set()
        for j, window in enumerate(windows):
            repeated |= set(range(j, j + 3)) if uses[window] > 1 else set()
        lines, seen = text.split("\n"), set()
        again = 0
        for line in lines:
            again += line in seen and bool(line.strip(SPACES))
            seen.add(line)
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))), i
        assert (r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (again, len(repeated), failed), i
        assert r["kept"] == (not failed)


def test_quality_rules_on_labelled_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = judge(documents, labels.where("doc_id % 4 <> 0")).join(labels.where("doc_id % 4 = 0"), "doc_id").where(
        "not base_failed").select("quality", "kept").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.95


def test_trees_keep_directions():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 3))
    classes = (np.sin(3 * rows[:, 0]) + rows[:, 1] + rng.normal(size=3000) / 2 > 0).astype(float)
    free, bound = fit(rows, classes, [0, 0, 0]), fit(rows, classes, [-1, 1, 0])
    assert np.mean((free.log_odds(rows) > 0) == classes) > 0.85
    steps = np.linspace(-3, 3, 200)
    for column, direction in ((0, -1), (1, 1)):
        for row in rows[:50]:
            line = np.tile(row, (200, 1))
            line[:, column] = steps
            assert (np.diff(bound.log_odds(line)) * direction >= -1e-12).all()
    assert len(DIRECTIONS) == 10
    assert fit(rows[:0], classes[:0], [0, 0, 0]).log_odds(rows[:2]).tolist() == [0, 0]


def test_joined_crc():
    words = [b"a", b"", b"xyz" * 50, "é".encode(), b"q" * 70_000]
    crc = np.array([zlib.crc32(w) for w in words], np.uint32)
    for i, word in enumerate(words):
        both = joined_crc(np.full(len(words), crc[i]), crc, np.array([len(w) for w in words]))
        assert both.tolist() == [zlib.crc32(word + w) for w in words]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50), (2, 100_000)])
def test_resample(spark, documents, longest, buckets):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    target = ["the 日本 a b1", None, "x z the", ""]
    rows = [*enumerate(TEXTS), *((len(TEXTS) + i, t) for i, t in enumerate(TEXTS[-3:]))]
    own = {i: features(t) for i, t in rows}
    corpus, wanted = Counter(f for _, fs in own.values() for f in fs), Counter(f for t in target for f in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    want, fit_ones = {}, []
    for i, (words, fs) in own.items():
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * (s + buckets) / ((corpus[f] + 1) * (t + buckets)))) for f in fs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(fs), weight, score, None]
        fit_ones += [(-score, i)] if words >= 20 else []
    for rank, (_, i) in enumerate(sorted(fit_ones)[:25 * len(fit_ones) // 100]):
        want[i][3] = rank + 1
    targets = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = resample(documents, targets, longest, buckets, percent=25).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == want and len(got) == len(want)


def test_empty_tables(spark, documents):
    nothing, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert judge(nothing, labels).count() == 0 and resample(nothing, nothing).count() == 0
    assert all(r["rank"] or r["n_features"] >= 0 for r in resample(documents, nothing).collect())
    empty_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whiten(empty_vectors).schema == spark.createDataFrame([], OUT).schema and whiten(empty_vectors).count() == 0


def test_spectrum_of_dependent_and_repeated_rows():
    rng = np.random.default_rng(4)
    rows = np.floor(64 * rng.normal(0, 0.2, (900, 9)))
    rows[:, 3], rows[:, 5], rows[100:300] = rows[:, 4], 7, rows[0]
    parts = [add_rows(add_rows(empty(9), part[:40]), part[40:]) for part in np.split(rows, 3)]
    found = merge(merge(parts[0], empty(9)), merge(parts[1], parts[2]))
    centred = rows - rows.mean(0)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, centred.T @ centred, atol=1e-6)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(9), atol=1e-10)
    assert found.count == 900 and (found.total == rows.sum(0)).all()


def test_whiten(spark):
    rng = np.random.default_rng(6)
    vectors = {i: v for i, v in enumerate((rng.normal(0, 0.3, (500, 6)) * [3, 2, 1, 1, 0.5, 0.2]).astype(np.float32).tolist())}
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] + [0.0] * 5), (903, [1.0]), (904, []), (905, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, n int")
    rows = whiten(table.repartition(40), components=4).where("vec_id <> 903").collect()
    x = np.floor(64 * np.array(list(vectors.values()))) + 1_000_000
    centred = x - x.mean(0)
    variance, basis = np.linalg.eigh(centred.T @ centred / 500)
    variance, basis = variance[::-1], basis[:, ::-1]
    got = np.zeros((500, 4))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        own = [500 * int(a) - int(s) for a, s in zip(x[r["vec_id"]], x.sum(0))]
        assert (r["n"], r["deviation"]) == (500, sum(a * a for a in own))
        assert abs(r["explained"] * variance.sum() / variance[r["component"] - 1] - 1) < 1e-9
        assert r["identity_error"] < 1e-9
    want = centred @ basis[:, :4] / np.sqrt(variance[:4])
    assert len(rows) == 2000 and np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    alone = whiten(table).where("vec_id = 903").collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in alone] == [(1, 0, None, None)]


def test_large_deviations_are_exact():
    rows, total = np.array([[5.0, -3e9], [1e12, 0]]), np.array([12, -7_000_000_001])
    assert deviations(rows, 2, total).to_pylist() == [(10 - 12) ** 2 + (1_000_000_001) ** 2, None]
    assert pa.array([1]).type == deviations(rows[:1], 2, total).type
