"""Operators on documents against plain versions of themselves; all texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, near_duplicates, packing, quality, repeated_passages

SCHEMA = "doc_id long, text string, n_words string, source string"


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(30, 200))] for _ in range(25)]
    out = [" ".join(b) for b in base]
    for b in base[:12]:  # near copies with one to eight changed words
        for changes in (1, 3, 8):
            c = list(b)
            for _ in range(changes):
                c[rng.randrange(len(c))] = rng.choice(words)
            out.append("\n".join(c).upper().replace("É", "é") if changes == 3 else "  ".join(c))
    passage = " ".join(base[3][:20])
    out += [f"{out[20]} {passage} end", f"start {passage}", out[0], out[0], None, "", " \t\n", "one", "ONE", "two words", "x" * 5000, " ".join(base[5] * 20)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clashing name", "s") for i, t in texts.items()], SCHEMA).repartition(5)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w)} if 0 < len(w) < 3 else {tuple(w[k : k + 3]) for k in range(len(w) - 2)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, words=3, percent=85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5


def test_large_groups_are_compared_in_slices(docs, monkeypatch):
    expected = sorted(near_duplicates.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BUCKET_SLICE", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_SLICE", 2)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == expected


@pytest.mark.parametrize("window", [5, 13])
def test_repeats_match_a_plain_search(docs, texts, window):
    seen, expected = {}, {}
    for i, t in sorted(texts.items()):
        w = split(t)
        gone = set()
        for k in range(len(w) - window + 1):
            if seen.setdefault(tuple(w[k : k + window]), i) < i:
                gone.update(range(k, k + window))
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    out = repeated_passages.remove_repeats(docs, window)
    assert sorted(out.columns) == sorted(SCHEMA.replace(" long", "").replace(" string", "").split(", ") + ["n_removed"])
    found = {r.doc_id: r for r in out.collect()}
    assert {i: (r.n_words, r.n_removed, split(r.text)) for i, r in found.items()} == expected
    assert found[20].text == texts[20] and found[len(texts) - 8].text is None
    assert sum(n for _, n, _ in expected.values()) > 500


def test_bpe_agrees_with_tiktoken_and_round_trips(spark, docs, texts):
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    odd = ["aaaa" * 2000, "it's 1234 <|endoftext|>　日本語\n\n  x", "\x00\x01", "ab" * 3001]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.select("doc_id", "text").union(more), tokens), tokens).collect()
    every = texts | {1000 + i: t for i, t in enumerate(odd)}
    assert {r.doc_id: r.ids for r in rows} == {i: known.encode_ordinary(t or "") for i, t in every.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in every.items()}


def test_packing_places_every_token_once(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    known = tokenizers.Tokenizer.from_file(path)
    known.encode_special_tokens = True
    ids = {i: b"".join(x.to_bytes(4, "little") for x in [*known.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, packing.read_tokenizer(spark, path), length=64).collect():
        assert len(r.ids) == 4 * r.length and 4 * r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces.items()} == ids
    lengths = []
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        lengths.append(end)
    assert Counter(lengths)[64] >= len(lengths) - 1 and max(lengths) == 64


def test_quality_tells_held_out_documents_apart(spark, sf001):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):  # toxic and shouting texts are made up
        w = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        grade = i % 3
        if grade == 0:
            w[rng.randrange(len(w))] = rng.choice(["nastyone", "nastytwo"])
        rows.append((i, " ".join(w).upper() + "!!" if grade == 1 else " ".join(w), grade))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, expected_grade int")
    rated = docs.where("doc_id < 1000").select("doc_id", F.col("expected_grade").alias("grade"))
    scored = quality.score(docs, quality.fit_on_labels(docs, rated)).collect()
    truth = {i: g for i, _, g in rows}
    held_out = [(truth[r.doc_id], r) for r in scored if 1000 <= r.doc_id < 1500]
    assert sum((r.top_probability >= 0.5) == (g == 2) for g, r in held_out) > 0.97 * len(held_out)
    assert sum(round(r.expected_grade) == g for g, r in held_out) > 0.9 * len(held_out)
    assert len(scored) == len(rows) + 2


def test_documents_without_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (3, text), (None, None), (5, text)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups) == [(0, 0, True), (0, 0, True), (3, 3, True), (5, 3, False)]
    cut = repeated_passages.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, 0), (0, 60), (3, 0), (5, 60)]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.graded(none, labels).count() == 0
