from pyspark.sql import functions as F

from tessera.operators import posts as po

# made-up feed messages for the test: a plain post, a twice-encoded one, a
# delete notice, a truncated one, an empty value, and a post whose text says "delete"
RAW = [
    (1, '{"id": 10, "created_at": "Mon Oct 01 00:00:04 +0000 2018", "text": "Good. Bad!", "lang": "en", '
        '"user": {"id": 1, "screen_name": "a"}, "geo": null, "entities": {"hashtags": [{"text": "Vote"}]}}'),
    (2, '"{\\"id\\": 11, \\"created_at\\": \\"Mon Oct 01 00:01:00 +0000 2018\\", \\"text\\": \\"x\\", \\"lang\\": \\"en\\", '
        '\\"entities\\": {\\"hashtags\\": []}}"'),
    (3, '{"delete": {"status": {"id": 12}}}'),
    (4, '{"id": 13, "text": "cut'),
    (5, ""),
    (6, '{"id": 14, "created_at": "Mon Oct 01 00:02:00 +0000 2018", "text": "please delete this", "lang": "en", '
        '"entities": {"hashtags": [{"text": "tech"}]}}'),
    (7, '{"id": 10, "created_at": "Mon Oct 01 00:00:04 +0000 2018", "text": "Good. Bad!", "lang": "en", '
        '"user": {"id": 1, "screen_name": "a"}, "geo": null, "entities": {"hashtags": [{"text": "Vote"}]}}'),
]


def _raw(spark):
    rows = [(o, f"2018-10-01 00:0{o}:00", v) for o, v in RAW]
    return spark.createDataFrame(rows, "msg_offset long, arrived_at string, value string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at")
    )


def test_decode_keeps_posts_and_drops_junk(spark):
    msgs = po.decode_messages(_raw(spark))
    assert sorted(r["id"] for r in msgs.collect()) == [10, 10, 11, 14]
    first = {r["id"]: r for r in po.first_arrivals(msgs).collect()}
    assert first[10]["msg_offset"] == 1
    assert first[11]["hashtags"] == []
    kept = po.first_arrivals(msgs).where(po.is_kept())
    assert sorted(r["id"] for r in kept.collect()) == [10, 14]


def test_signed_sentence_rule(spark):
    # a large lexicon: 60,000 made-up words beside the three of the test
    made_up = spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("term"), F.lit(1).alias("weight"))
    lex = spark.createDataFrame([("good", 1), ("bad", -1), ("caf", 2)], "term string, weight int").union(made_up)
    texts = [(0, "Good. Bad! Good? Bad."), (1, "café"), (2, "..."), (3, None), (4, "none here. w59999 good good")]
    df = po.score_sentiment(spark.createDataFrame(texts, "id long, text string"), lex).orderBy("id")
    got = [(r["sentiment"], r["n_sentences"]) for r in df.collect()]
    # classes 3, 1, 3, 1 score 3 - 1 + 3 - 1 = 4; 'café' loses its accent and becomes 'caf' (class 4)
    assert got[0] == (4, 4)
    assert got[1] == (4, 1)
    assert got[2] == (0, 0) and got[3] == (0, 0)
    assert got[4] == (6, 2)  # no known word: 2; three good ones: at most 4


def test_concepts_and_terms_of_posts(spark):
    posts = spark.createDataFrame([(1, "Vote, vote for #Jobs", ["Vote", "#vote "]), (2, "voted", ["JOBS", "vote"]), (3, None, [])], "id long, text string, hashtags array<string>")
    concepts = spark.createDataFrame([("a", "vote"), ("b", "vote"), ("b", "jobs")], "concept string, tag string")
    assert sorted((r["id"], r["concept"]) for r in po.assign_concepts(posts, concepts).collect()) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert [tuple(r) for r in po.tracked_terms(posts, concepts).collect()] == [(1, ["jobs", "vote"])]


def test_current_concepts_latest_and_normalized(spark):
    rows = [
        ("health", ["#HealthCare ", "#Medicare"], "2018-09-21 08:00:00"),
        ("health", ["#Vote", None], "2018-09-22 08:00:00"),
        ("Health", ["healthcare"], "2018-09-21 08:00:00"),
        ("jobs", None, "2018-09-21 08:00:00"),
    ]
    df = spark.createDataFrame(rows, "concept string, hashtag_list array<string>, updated_at string").withColumn(
        "updated_at", F.to_timestamp("updated_at")
    )
    got = sorted((r["concept"], r["tag"]) for r in po.current_concepts(df).collect())
    assert got == [("Health", "healthcare"), ("health", "vote")]
