"""The published feed in several formats, and scores learned from several models; all rows are made up unless read from a table."""

import datetime as dt
import hashlib
import json

import pytest

from tessera.operators import posts as po
from tessera.plans import posts, scores
from tessera.sources.tables import LABELS, read_table

TEXTS = ["plain", "line\nbreak\r\nand\ttab", 'a "quote", a comma', "back\\slash \\n \\\\\" end\\", "  outer blanks  ", "Grüße 😀   \u0085", ",", '"', "null"]


def message(number, text):
    post = {"id": number, "lang": "en", "text": text, "created_at": "Mon Oct 01 00:00:04 +0000 2018" if number % 2 else "no time", "user": {"id": 7, "screen_name": "made,up"}, "entities": {"hashtags": [{"text": "b"}, {"text": "a"}, {"text": "b"}]}, "geo": {"type": "Point", "coordinates": [0.1, -2.5e-7]} if number % 3 else None}
    return json.dumps(post, ensure_ascii=False)


def test_relay_has_a_row_for_every_archived_message(spark, sf0001):
    relayed = posts.post_feed_relay(spark, sf0001)
    kept = po.decode_messages(read_table(spark, sf0001, "post_stream")).where(po.is_kept())
    assert sorted(r[0] for r in relayed.select("msg_offset").collect()) == sorted(r[0] for r in kept.select("msg_offset").collect())


def test_combined_scores_keep_up_with_the_best_model(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    found = scores.stacked_scores(spark, tables, str(tmp_path / "stack")).toPandas()
    assert not found.duplicated(["comment_id", "target"]).any() and found.score.between(0, 1).all()
    assert (found.prediction == (found.score > 0.5)).all()
    assert all(hashlib.md5(c.encode()).hexdigest() < "4cd" for c in found.comment_id)
    given = scores.scored_rows(spark, tables).where("p is not null and not isnan(p)").select("comment_id").distinct().toPandas().comment_id
    test = {c for c in given if hashlib.md5(c.encode()).hexdigest() < "4cd"}
    assert set(zip(found.comment_id, found.target, strict=True)) == {(c, t) for c in test for t in LABELS}
    auc = spark.read.parquet(f"{tmp_path}/stack/auc").where("n_pos >= 20").toPandas()
    assert "toxic" in set(auc.target)
    for _, runs in auc.groupby("target"):
        single = runs[runs.model != "combined"].roc_auc.max()
        assert runs[runs.model == "combined"].roc_auc.item() >= single - 0.02


def test_scores_of_unlike_and_missing_models(spark, tmp_path):
    """One model is right, one is reversed, one never scores; some comments have only one of them, or none."""
    ids = [f"c{i}" for i in range(400)]
    labels = [(c, "text", *[int(i % 2)] * 5, 0) for i, c in enumerate(ids)]
    spark.createDataFrame(labels, "comment_id string, comment_text string, " + ", ".join(f"{c} int" for c in LABELS)).write.parquet(f"{tmp_path}/comments.parquet")
    nan, rows = float("nan"), []
    for i, c in enumerate(ids):
        p = 0.6 + i % 7 / 20 if i % 2 else 0.4 - i % 5 / 20
        rows += [(c, "good", *[p] * 6)] * 2 if i % 10 else [(c, "good", *[nan] * 6)]
        rows += [(c, "reversed", *[1 - p] * 6)] if i % 3 else []
        rows += [(c, "silent", *[None] * 6)]
    rows.append(("unknown", "good", *[0.5] * 6))
    spark.createDataFrame(rows, "comment_id string, model string, " + ", ".join(f"{c} double" for c in LABELS)).write.parquet(f"{tmp_path}/comment_scores.parquet")
    found = {(r.comment_id, r.target): r for r in scores.stacked_scores(spark, str(tmp_path)).collect()}
    test = [i for i, c in enumerate(ids) if hashlib.md5(c.encode()).hexdigest() < "4cd" and (i % 10 or i % 3)]
    assert set(found) == {(ids[i], t) for i in test for t in LABELS}
    assert all(found[ids[i], "toxic"].prediction == i % 2 for i in test)
    assert all(r.score == 0 for (_, target), r in found.items() if target == LABELS[-1])  # never seen in training
