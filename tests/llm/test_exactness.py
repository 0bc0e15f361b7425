"""Cases in which hashes, rounding or unlike lengths could give wrong results; all rows are made up."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_duplicates, page_text, repeated_passages, vector_duplicates, vector_search


@pytest.fixture(scope="module")
def alike():
    """Two words of 1,024 letters that every polynomial hash modulo 2^64 takes for equal."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_unlike_words_are_told_apart(spark, alike):
    rest = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, alike[0]), (2, alike[1]), (3, f"{alike[0]} {rest}"), (4, f"{alike[1]} {rest}"), (5, f"{alike[0]} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs.where("doc_id < 3"), 3, 85).collect()} == {1: 1, 2: 2}
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 13}


@pytest.mark.parametrize("kind", ["large", "far", "negative"])
def test_scores_of_any_size_are_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 32)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8))
    if kind == "large":
        x *= 1e5
    elif kind == "far":
        x *= 1e6  # products beyond 2^53
    else:  # queries on one side, all data on the other: scores near -1.6e10
        x = x * 1e-2 + 700 * np.where(np.arange(300) % 20 == 0, 1, -1)[:, None]
    whole = [[int(v) for v in row] for row in np.floor(64 * x)]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in range(0, 300, 20):
        scores = [(j, sum(a * b for a, b in zip(whole[i], whole[j]))) for j in range(300) if j != i]
        assert found[i] == sorted(scores, key=lambda s: (-s[1], s[0]))[:20]


def test_shorter_vectors_fill_blocks_of_their_own(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=3 if i < 80 else 5) + (9 if i < 80 else -9)).tolist(), 1) for i in range(160)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    full = np.array([v + [0.0] * (5 - len(v)) for _, v, _ in rows])
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert {r.vec_id: r.n_links for r in vector_duplicates.link_groups(table, 0.93, 40).collect()} == dict(enumerate(links.tolist()))
    assert vector_search.top_k(table, F.col("vec_id") % 20 == 0, 5).count() == 8 * 5


def test_article_text_stays_whatever_its_names_or_length(spark, sf001):
    model = page_text.fit(spark.read.parquet(f"{sf001}/pages.parquet"))
    first, last = "First part, which is long enough to be read, really, by anyone.", "Last part with some more words in it, and a full stop."
    parts = {
        "<h1>T</h1><table><tr><td>1</td><td>2</td></tr></table>": "T\n1\n2",
        '<div class="legal-text"><p>The contract was signed in 1990, and it held.</p></div>': "The contract was signed in 1990, and it held.",
        '<p class="reader">A reader of books is a happy person, they say.</p>': "A reader of books is a happy person, they say.",
        "<!-->Hello there<!-- no --->": "Hello there",
        "<p class=it's>Hello</p>": "Hello",
        "<p title=don't>Hello</p><p title=can't>World</p>": "Hello\nWorld",
    }
    menu = '<div class="menu"><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></div>'
    rows = [(k, f"<body>{menu}<article><p>{first}</p>{part}<p>{last}</p></article><footer>(c)</footer>") for k, part in enumerate(parts)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"), model).collect()}
    assert found == {k: f"{first}\n{text}\n{last}" for k, text in enumerate(parts.values())}


def test_tags_that_never_close_take_linear_time():
    begin = time.perf_counter()
    assert [t for t in page_text.parse("<p>One</p>" + "<a " * 100_000).text if t] == ["One"]
    assert time.perf_counter() - begin < 1
