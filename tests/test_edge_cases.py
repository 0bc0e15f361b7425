"""Cases at the edge of an operator's domain; all rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tessera.functions.text import normalize_tag
from tessera.operators import evaluation, features, ordering, sampling
from tessera.operators import posts as post_operators
from tessera.sources.tables import POST_STREAM


def test_downsampling_without_positives_keeps_nothing(spark):
    assert sampling.downsample_majority(spark.createDataFrame([(1, 0), (2, 0)], "id long, y int"), "id", "y", 1).count() == 0


def test_tags_lose_all_white_space_around_them(spark):
    assert spark.range(1).select(normalize_tag(F.lit("\t #Tag \n"))).first()[0] == "tag"


def test_running_totals_of_large_and_of_crowded_values(spark):
    values = [-1e300, -1e9, -1.0, 0.0, 1e9] + [k * 1e-9 for k in range(1, 500)]
    rows = spark.createDataFrame([(key, v, 2) for key in "ab" for v in values], "k string, x double, n long")
    for descending in (False, True):
        found = ordering.running_totals(rows, ["k"], ["x"], ["n"], descending).collect()
        ranks = {v: 2 * i + 2 for i, v in enumerate(sorted(values, reverse=descending))}
        assert len(found) == len(rows.collect()) and all(r.cum_n == ranks[r.x] for r in found)


def test_dictionary_indices_follow_the_order_of_values(spark):
    rows = spark.createDataFrame([("same prefix %03d" % (k * 7 % 300), "x" if k % 2 else None) for k in range(300)], "a string, b string")
    found = sorted(map(tuple, features.category_dictionary(rows, ["a", "b"], 13).select("feature_id", "value", "idx").collect()))
    assert [r[2] for r in found] == list(range(13, 13 + 301))


def test_rare_values_collapse_in_every_copy_of_a_row(spark):
    rows = spark.createDataFrame([(1, "x", ""), (1, "x", ""), (2, "y", None), (3, "x", "z")], "id long, a string, b string")
    found = features.collapse_rare(rows, ["a", "b"], 1, ["id"]).collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 'x', '')", "(1, 'x', '')", "(2, 'aa', None)", "(3, 'x', 'aa')"]


def test_categories_may_end_in_an_equals_sign(spark):
    rows = spark.createDataFrame([(1, 0, "ab="), (2, 0, "")], "impression_id long, label int, c string")
    assert [r.impression_id for r in features.hashed_entries(rows, [], ["c"], 64).collect()] == [1]


def test_auc_with_billions_of_rows_in_each_class(spark, monkeypatch):
    n = 4_000_000_000
    counts = spark.createDataFrame([("m", 0.9, n, 0, n, 0, n, n), ("m", 0.1, 0, n, n, n, n, n)], "model string, p double, pos long, neg long, cum_pos long, cum_neg long, tot_pos long, tot_neg long")
    monkeypatch.setattr(evaluation, "score_counts", lambda scored, keys: scored)
    assert evaluation.curve_metrics(counts, ["model"]).first().roc_auc == 1.0
    assert evaluation.best_threshold(counts, ["model"]).first().j == 1.0


def test_tag_candidates_count_posts_of_the_concept(spark):
    rows = [(1, ["Sun", "#beach ", "BEACH"]), (2, ["sun", "sea"]), (3, ["sea"]), (4, ["#", " rain", None])]
    concepts = spark.createDataFrame([("summer", "sun"), ("weather", "sun"), ("weather", "rain"), ("weather", "sea")], "concept string, tag string")
    found = post_operators.tag_candidates(spark.createDataFrame(rows, "id long, hashtags array<string>"), concepts).collect()
    assert sorted(map(tuple, found)) == [("summer", "beach", 1, 1, 1.0), ("summer", "sea", 1, 2, 0.5), ("weather", "beach", 1, 1, 1.0)]


def test_a_constant_component_has_no_spread(spark):
    entries = spark.createDataFrame([(i, 0, 0.7) for i in range(997)] + [(1, 1, 0.7)], "impression_id long, idx int, value double")
    copies = spark.createDataFrame([(i, 1 + i % 2) for i in range(997)], "impression_id long, copies long")
    scales = {r.idx: r.scale for r in features.entry_scales(entries, copies, 997 + 498).collect()}
    assert scales[0] == 0 and scales[1] > 0


def test_objects_with_a_delete_key_are_no_posts(spark):
    raw = [json.dumps({"id": 1, "delete": None}), json.dumps({"id": 2, "text": "delete"}), json.dumps(json.dumps({"id": 3, "delete": {}})), json.dumps({"id": 4, "user": {"delete": 1}})]
    rows = spark.createDataFrame([(i, dt.datetime(2018, 10, 1), v) for i, v in enumerate(raw)], POST_STREAM)
    assert sorted(r.id for r in post_operators.decode_messages(rows).collect()) == [2, 4]


def test_collapsing_rare_values_never_sorts_the_wide_rows(spark, monkeypatch):
    monkeypatch.setattr(features, "COMMON", 3)  # "x" is common, "y" is not
    rows = spark.createDataFrame([(k, "x" if k < 6 else "y" if k < 8 else f"z{k}") for k in range(10)], "id long, a string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = features.collapse_rare(rows, ["a"], 1, ["id"])
        assert dict(map(tuple, found.collect())) == {k: "x" if k < 6 else "y" if k < 8 else "aa" for k in range(10)}
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "shuffle_hash" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_columns_collapse_as_one_does(spark):
    names = [f"c{i}" for i in range(features.BITS + 2)]
    rows = spark.createDataFrame([(k, *["often" if k else "once"] * len(names)) for k in range(3)], "id long, " + ", ".join(f"{c} string" for c in names))
    found = {r[0]: set(r[1:]) for r in features.collapse_rare(rows, names, 1, ["id"]).collect()}
    assert found == {0: {"aa"}, 1: {"often"}, 2: {"often"}}
