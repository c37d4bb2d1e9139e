"""Token files, packing, search, models and page extraction on small tables
made up for the tests."""

import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import pseudo_likelihood as likelihood
from strata.llm.html_text import main_text
from strata.llm.packing import hilbert_keys, pack_documents
from strata.llm.token_files import pack_numbers, read_token_files, unpack_numbers, write_token_files
from strata.llm.tokens import tokenizer_path
from strata.llm.top_k import top_k
from strata.llm.words import split_words
from strata.llm.wrappers import extract, infer, load

TEXTS = [None, "", "Hello, world. It's 3.5, isn't it?", "Été, H̱i <|endoftext|> <|ENDOFTEXT|>", "a.b, c., ...d,",
         "long words " * 3000, "日本語 テスト。", "Hello, world. It's 3.5, isn't it?"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i * 3: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}


def test_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 9], dtype=np.uint32)
    for count in range(len(numbers) + 1):
        assert unpack_numbers(*pack_numbers(numbers[:count]), count).tolist() == numbers[:count].tolist()


def test_token_files(spark, documents, ids, tmp_path):
    write_token_files(documents, str(tmp_path / "tokens"), tokenizer_path())
    rows, at = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()), 0
    for row, (name, own) in zip(rows, sorted(ids.items()), strict=True):
        assert (row["doc_id"], row["start"]) == (name, at)
        assert np.frombuffer(row["ids"], "<u4").tolist() == own
        at += len(own)


def test_packing(documents, ids):
    found, places = {name: [] for name in ids}, []
    for r in pack_documents(documents, tokenizer_path(), 64).orderBy("doc_id", "start").collect():
        assert r["start"] == len(found[r["doc_id"]])
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places += [r["sequence_id"] * 64 + r["offset"] + i for i in range(r["length"])]
    assert found == ids and sorted(places) == list(range(len(places)))


def test_hilbert_curve_takes_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_top_k(spark):
    random = np.random.default_rng(3)
    vectors = {i: np.round(random.normal(0, 0.2, 6), 1).tolist() for i in range(300)}     # many ties
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0]), (904, []), (905, [0.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    whole[905] = np.zeros(6, int)
    want = set()
    for i in [*range(0, 300, 30), 905]:
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        want |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    queries = table.where("vec_id % 30 = 0 or vec_id = 905")
    for at_once in (100, 2):
        got = top_k(table, queries.union(queries), at_once=at_once).where("query_id not in (903)").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_network_gradients_and_fit():
    random = np.random.default_rng(1)
    numbers, at, flat = random.integers(0, 1024, 200).astype(np.int32), np.arange(2, 150), likelihood.first_weights()
    slope = likelihood.gradients(likelihood.split_weights(flat), numbers, at)
    for i in random.choice(np.flatnonzero(np.abs(slope) > 1e-4), 10):
        costs = []
        for step in (1e-4, -1e-4):
            moved = flat.astype(np.float64)
            moved[i] += step
            costs.append(-likelihood.log_probabilities(likelihood.split_weights(moved), numbers, at).mean())
        assert abs((costs[0] - costs[1]) / 2e-4 - slope[i]) < 1e-5


def test_every_word_has_its_own_probability():
    words = [f"w{i}" for i in range(5000)]
    uses = np.arange(6000, 1000, -1)
    hashes = split_words(pa.array([" ".join(words)]), likelihood._WORDS).hash
    vocabulary = likelihood.Vocabulary(hashes, uses)
    text = likelihood.padded(pa.array([f"w0 w1 {word} w2 w3" for word in words]), vocabulary)
    flat = likelihood.first_weights()
    w, hidden = likelihood.split_weights(flat), text.at[2::5]
    logs = likelihood.log_probabilities(w, text.numbers, hidden, text.places, vocabulary.shares)
    # What is left belongs to spelled words and padding.
    other = np.array([*text.numbers[:2], 0, *text.numbers[5:7]])
    other[:2], other[3:] = text.numbers[2:4], text.numbers[5:7]
    for number in (1022, 1023):
        other[2] = number
        logs = np.append(logs, likelihood.log_probabilities(w, other, np.array([2])))
    assert abs(np.exp(logs).sum() - 1) < 1e-3
    assert len(set(zip(text.numbers[hidden].tolist(), text.places[hidden].tolist()))) == 5000
    slope = likelihood.gradients(w, text.numbers, hidden, text.places, vocabulary.shares)
    random = np.random.default_rng(1)
    for i in random.choice(np.flatnonzero(np.abs(slope) > 1e-4), 20):
        costs = []
        for step in (1e-4, -1e-4):
            moved = flat.astype(np.float64)
            moved[i] += step
            costs.append(-likelihood.log_probabilities(likelihood.split_weights(moved), text.numbers, hidden, text.places,
                                                       vocabulary.shares).mean())
        assert abs((costs[0] - costs[1]) / 2e-4 - slope[i]) < 1e-5


def test_likelihood_tells_rare_words_apart(spark):
    # Made-up texts: "banana" is spelled like other rare words, the last word has the same letters in an unusual order.
    rows = [(i, f"red green bana{'na' * (i % 7)} blue white") for i in range(70)] + [(900, "red green nbbnnbab blue white")]
    got = {r["doc_id"]: r["log_likelihood"] for r in likelihood.score(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] > got[900] + 5


def test_likelihood_prefers_usual_order(spark):
    usual = ["red green blue white black " * 20] * 200
    rows = [*enumerate(usual), (900, "blue red black green white " * 20), (901, None), (902, "")]
    got = {r["doc_id"]: r for r in likelihood.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0]["per_word"] > got[900]["per_word"] + 0.5
    assert (got[901]["n_words"], got[902]["log_likelihood"], got[901]["per_word"]) == (0, 0.0, None)


def test_main_text(spark):
    def page(middle, end="</body></html>"):
        return ("<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a>"
                f"<li>News</ul></nav><div class='content'>{middle}</div><div class='comments'><p>First!</p></div>"
                f"<footer>&copy; us</footer>{end}")
    cases = [("<h1>A &amp; B</h1><p>One<br>two <b>th</b>ree", "A & B One two three"),
             ("<h1>C</h1><p>x</p><p>y\n z</p><form>Sign up</form><ul><li>1<li>2</ul>", "C x y z 1 2"),
             ("<h1>D</h1><aside>buy</aside><p>only <!-- no --> this &lt;p&gt;</p>", "D only this <p>"),
             ("<p>" + "long " * 50, " ".join(["long"] * 50))]
    rows = [(i, f"http://a.example/{i}", page(html)) for i, (html, _) in enumerate(cases)]
    rows += [(10, None, None), (11, "nonsense", ""), (12, "http://b.example", "just text"), (13, "http://a.example", page(cases[0][0], ""))]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict(enumerate(want for _, want in cases)) | {10: "", 11: "", 12: "just text", 13: cases[0][1]}
    assert pa.array(list(got.values())).null_count == 0


@pytest.mark.parametrize("body, want", [
    ("<article><p>a</p></article><article><p>b</p></article>", "a b"),
    ("<article class='x'><p>a</p></article><p>between</p><article class='y'><h2>b</h2></article>", "a between b"),
    ("<h1>T</h1><section><p>one</p></section><section><p>" + "two " * 30 + "</p></section>", "T one" + " two" * 30),
    ("<main><h1>T</h1><p>a</p></main><footer>no</footer>", "T a")])
def test_articles_in_several_elements(body, want):
    page = f"<html><body><nav>Home</nav>{body}</body></html>"
    other = "<html><body><nav>Home</nav><article><p>c</p></article></body></html>"
    for sample in ([page], [page, other], [other, page], [other], []):
        assert extract(page, load(infer(sample))) == want


@pytest.mark.parametrize("body, want", [
    ("<body class='has-sidebar page-no-ads'><div class='with-menu'><p>a</p></div>", "a"),
    ("<body id=header><p>a <span class='advert'>BUY <b>now</b></span> b</p><p>c<a class='share-button'>Share</a></p>", "a b c"),
    ("<body><p>a <span class='ad'>BUY</p><p>b <code class='comment'>x</code></p>", "a b x"),
    ("<body><div class='page-header'>no</div><div class='comment-list'><p>no</p></div><p>a</p>", "a")])
def test_layout_words_and_elements_within_a_line(body, want):
    assert extract(f"<html>{body}</body></html>", load(infer([]))) == want


def test_template_texts_are_left_out():
    # Made-up pages: a notice without any telling name stands on all of them.
    def page(i):
        return (f"<html><body><div class='x'><h1>Title {i}</h1><p>We changed our terms.</p><p>{f'story {i} ' * 9}</p>"
                "<p>Yes.</p></div></body></html>")
    pages = [page(i) for i in range(6)]
    wrapper = load(infer(pages))
    assert extract(page(9), wrapper) == "Title 9 " + " ".join(["story 9"] * 9)
    assert "terms" in extract(page(9), load(infer(pages[:3])))       # too few pages to tell
    assert "terms" in extract(page(1), load(infer([page(1)] * 6)))   # copies of one page


def test_malformed_pages_take_linear_time():
    start = time.process_time()
    for piece in ("<a ", "<div>", "<div>x", "</", "<!", "<p '\"", "<section></div>", "<div>x</section>", "<b class=ad>", "<ul><li>x"):
        page = "<html><body><p>ok</p>" + piece * 40_000
        assert extract(page, load(infer([page, "<html><body><p>x</p></body></html>"]))).startswith("ok")
    assert time.process_time() - start < 60
