"""Text operators against plain Python over small texts made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.decontamination import find_benchmark
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.near_duplicates import linked, near_duplicates
from strata.llm.outlines import close_pairs, outlines
from strata.llm.substring_dedup import cut_repeats

SCHEMA = "doc_id long, text string, key long, n_words long"     # the last two clash with inner names
SPACES = " \t\n\r\v\f"
random.seed(7)
WORDS = [f"w{i}" for i in range(60)] + ["Ünï", "日本", "A", "a", "x.", "\x00"]


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _texts():
    plain = [" ".join(random.choices(WORDS, k=random.choice([1, 2, 3, 5, 8, 14, 40, 120]))) for _ in range(60)]
    out = list(plain)
    for text in plain:
        words = text.split(" ")
        for share in (0.02, 0.05, 0.1):
            out.append(" ".join(random.choice(WORDS) if random.random() < share else w for w in words))
        out.append(random.choice(plain) + "\n Menu  \n" + " ".join(words[:20]))
    return [None, "", " ", "\n\n", "one", "ONE", *out, *plain[:12], "same words " * 400, "\n".join(["menu"] * 30)]


@pytest.fixture(scope="module")
def texts():
    found = _texts()
    random.shuffle(found)
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.mark.parametrize("share, shingle", [(85, 4), (80, 5)])
def test_near_duplicates(documents, texts, share, shingle):
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split(f"[{SPACES}]+", low(text or "")) if w]
        windows = {tuple(words[j:j + shingle]) for j in range(len(words) - shingle + 1)}
        sets[i] = windows or ({tuple(words)} if words else set())
    label = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents, share, shingle).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in texts}
    assert len(set(label.values())) < len(texts) - 30


def test_outlines_tell_unrelated_sets_apart_and_keep_all_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    # a chain in which neighbours share half of their members, and a near copy of each set
    sets = [base[i * 50:i * 50 + size] for i in range(40) for size in (100, 90)]
    size = np.array([len(s) for s in sets])
    a, b = close_pairs(np.zeros(len(sets), dtype=np.uint64), size,
                       outlines(np.concatenate(sets), np.concatenate([[0], np.cumsum(size)])), 80)
    assert set(zip(a.tolist(), b.tolist())) == {(i, i + 1) for i in range(0, len(sets), 2)}


def test_cut_repeats(documents, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    got = {r["doc_id"]: r for r in cut_repeats(documents).collect()}
    for i, own in words.items():
        gone = set()
        for j in range(len(own) - 12):
            if first[tuple(own[j:j + 13])] < i:
                gone |= set(range(j, j + 13))
        assert got[i]["text"] == b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(gone))
        assert gone == {j for r in got[i]["repeats"] for j in range(r["start"], r["start"] + r["words"])}


@pytest.mark.parametrize("shard_lines", [250_000, 1])
def test_drop_shared_lines(spark, documents, texts, shard_lines):
    def key(line):
        return low(line.strip(SPACES))
    held = Counter(k for t in texts.values() for k in {key(line) for line in (t or "").split("\n")})
    got = {r["doc_id"]: r for r in drop_shared_lines(documents, 3, keep=["n_words"], shard_lines=shard_lines).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        left = [line for line in lines if not key(line) or held[key(line)] < 3]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(left), len(lines), len(lines) - len(left))
        assert got[i]["n_words"] == 2


@pytest.mark.parametrize("shard_lines", [250_000, 1])
def test_copies_stay_whole(spark, shard_lines):
    # Made-up pages: copies of one text, pages with a line of their own, and a lone page of menu lines.
    shared = [f"line {i}" for i in range(20)]
    texts = ["\n".join(shared)] * 4 + [f"{shared[0]}\n\n{shared[1]}\nown {i}" for i in range(3)] + ["\n".join(shared[:3])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_shared_lines(documents, 4, copies=True, shard_lines=shard_lines).collect()}
    assert got == dict(enumerate(texts[:4] + [f"\nown {i}" for i in range(3)] + [""]))


def test_links_of_many_sets_in_little_memory():
    random = np.random.default_rng(1)
    families = [np.sort(random.choice(1 << 40, 20, replace=False)).astype(np.uint64) for _ in range(2000)]
    sets = [np.delete(families[i % 2000], i // 2000) for i in range(6000)]
    tracemalloc.start()
    label = linked(sets, 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert label.tolist() == [i % 2000 for i in range(6000)]
    assert peak < 100 << 20


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_find_benchmark(spark, documents, texts, block):
    items = [(1, texts[5]), (2, " ".join(WORDS[3:5])), (10, None), (11, "..."), (None, "w7 w8"),
             *((20 + i, texts[i]) for i in range(40, 60))]
    windows = defaultdict(set)

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))
    for name, text in items:
        own = words(text)
        size = min(10, len(own))
        for j in range(len(own) - size + 1) if size else ():
            windows[tuple(own[j:j + size])].add(name)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in find_benchmark(documents, benchmark, block=block).collect()}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for j in range(len(own) - size + 1):
                if tuple(own[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    names |= windows[tuple(own[j:j + size])]
        assert hit == {j for s in got[i]["spans"] for j in range(s["start"], s["start"] + s["words"])}
        assert got[i]["items"] == sorted(str(x) for x in names if x is not None)
    clean = find_benchmark(documents, benchmark, cut=True, block=block)
    assert find_benchmark(clean, benchmark).where("size(spans) > 0").count() <= 2     # words that meet after a cut


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).isEmpty() and cut_repeats(none).isEmpty() and drop_shared_lines(none).isEmpty()
    assert find_benchmark(documents, benchmark).where("size(spans) > 0").isEmpty()
