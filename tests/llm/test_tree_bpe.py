"""Segment-tree BPE against the tokenizers library; all texts are made up."""

import hashlib
import os
import random

import pytest
import tokenizers

from tessera.llm import tree_bpe


@pytest.fixture(scope="module")
def known():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tree_bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = "abcdefghijklmnop éßœ日本 \n\t.,'’0123456789"
    noise = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return [*noise, None, "", " ", "a" * 63, "a" * 64, "b" * 65, "ab" * 20000, "<|endoftext|>", "x<|endoftext|> <|endoftext|><|endoftext", "it's 12 \x00\x01\x85 ​ x", noise[0]]


def test_ids_and_text_equal_the_library(spark, known, texts):
    vocabulary = tree_bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], tree_bpe.TOKENIZER_FILE))
    docs = spark.createDataFrame([(i, t, "clashing name") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = {r.doc_id: r for r in tree_bpe.decode_ids(tree_bpe.encode_texts(docs, vocabulary), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == known.decode(ids, skip_special_tokens=False) == (text or "")
    cut = spark.createDataFrame([(1, [ids[0]]), (2, None)] if (ids := known.encode("日").ids) else [], "doc_id long, ids array<int>")
    assert {r.doc_id: r.decoded for r in tree_bpe.decode_ids(cut, vocabulary).collect()} == {1: known.decode(ids[:1]), 2: None}
    assert tree_bpe.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_long_and_short_pieces_merge_alike(spark):
    vocabulary = tree_bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], tree_bpe.TOKENIZER_FILE))
    encoder, rng = tree_bpe.TreeEncoder(vocabulary), random.Random(4)
    pieces = [bytes(rng.choice(b"aetns ") for _ in range(rng.randint(1, 31))) for _ in range(500)]
    assert encoder.merge_short(pieces, 32) == [encoder.merge_long(p) for p in pieces]


def test_digests_of_documents(spark, sf0001, known):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = tree_bpe.token_digests(spark, sf0001).collect()
    assert len(rows) == len(text)
    for r in rows:
        ids = known.encode(text[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()


def test_slices_of_id_lists_are_decoded(spark):
    vocabulary = tree_bpe.Vocabulary((b"a", b"bc", b"\xe6"), (), ())  # made up
    rows = [(i, None if i % 7 == 0 else [i % 3] * (i % 5)) for i in range(600)]
    found = tree_bpe.decode_ids(spark.createDataFrame(rows, "id long, ids array<int>").coalesce(1), vocabulary).collect()
    assert all(r.decoded == (None if r.ids is None else b"".join(vocabulary.tokens[i] for i in r.ids).decode("utf-8", "replace")) for r in found)
