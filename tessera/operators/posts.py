"""Post-feed operators: decoding, filtering, lexicon scoring, concept matching.

Words and hashtags are looked up in the lexicon and the concepts' tags by
joins, so these tables may have any size; Spark broadcasts them while they are
small.  The same functions serve batch jobs and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.posts import FLAT_POST, decode_post, is_delete_notice, post_time
from tessera.functions.text import ascii_only, normalize_tag, sentence_tokens, sentences, unicode_word_split

POST_COLUMNS = ["id", "created_at", "lang", "text", "user_id", "screen_name", "hashtags", "geo", "arrived_at"]


def decode_messages(raw: DataFrame) -> DataFrame:
    """Raw (msg_offset, arrived_at, value) to one typed row per decodable post message.

    Delete notices, non-objects, malformed JSON and objects without a numeric
    id are dropped; copies of a post are kept (one row per message).
    """
    p = raw.where(~is_delete_notice(F.col("value"))).select("msg_offset", "arrived_at", decode_post(F.col("value")).alias("p")).where(
        F.col("p").isNotNull() & F.col("p.id").isNotNull()
    )
    return p.select(
        "msg_offset",
        F.col("p.id").alias("id"),
        post_time(F.col("p.created_at")).alias("created_at"),
        F.col("p.created_at").alias("created_at_text"),
        F.col("p.lang").alias("lang"),
        F.col("p.text").alias("text"),
        F.col("p.user.id").alias("user_id"),
        F.col("p.user.screen_name").alias("screen_name"),
        F.coalesce(F.transform(F.col("p.entities.hashtags"), lambda h: h["text"]), F.array().cast("array<string>")).alias(
            "hashtags"
        ),
        F.col("p.geo.coordinates").alias("geo"),
        "arrived_at",
    )


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per post id: the copy that arrived first."""
    cols = [c for c in messages.columns if c != "id"]
    first = messages.groupBy("id").agg(F.min_by(F.struct(*cols), F.struct("arrived_at", "msg_offset")).alias("m"))
    return first.select("id", *[F.col(f"m.{c}").alias(c) for c in cols])


def is_kept(df: DataFrame | None = None) -> Column:
    """English, non-empty text and at least one hashtag."""
    return (F.col("lang") == "en") & F.col("text").isNotNull() & (F.col("text") != "") & (F.size("hashtags") > 0)


def score_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add sentiment and n_sentences to posts with a unique ``id``, by the signed per-sentence rule.

    Each sentence's class is 2 plus its summed token weights, clamped to
    0..4; class 1 scores -1, other classes score themselves; sentences
    without tokens are ignored.  Only sentences with a known word are joined
    and summed: every other one scores 2.
    """
    tokens = F.filter(F.transform(sentences(ascii_only(F.col("text"))), sentence_tokens), lambda t: F.size(t) > 0)
    weights = lexicon.groupBy("term").agg(F.max("weight").alias("weight"))
    words = posts.select("id", F.posexplode(tokens).alias("sentence", "tokens")).select("id", "sentence", F.explode("tokens").alias("term"))
    known = words.join(weights, "term").groupBy("id", "sentence").agg(F.sum("weight").alias("weight"))
    grade = F.least(F.greatest(F.col("weight") + 2, F.lit(0)), F.lit(4))
    change = known.groupBy("id").agg(F.sum(F.when(grade == 1, -1).otherwise(grade) - 2).alias("_change"))
    n_sentences = F.coalesce(F.size(tokens), F.lit(0))
    n_sentences = F.greatest(n_sentences, F.lit(0)).cast("int")  # the size of null is -1 or null
    return posts.join(change, "id", "left").select(
        *posts.columns,
        (2 * n_sentences + F.coalesce("_change", F.lit(0))).cast("int").alias("sentiment"),
        n_sentences.alias("n_sentences"),
    )


def current_concepts(tags: DataFrame) -> DataFrame:
    """Latest definition of each concept (ties united), one row per normalized tag."""
    w = Window.partitionBy("concept")
    latest = tags.withColumn("_max", F.max("updated_at").over(w)).where(F.col("updated_at") == F.col("_max"))
    exploded = latest.select("concept", "updated_at", F.explode_outer("hashtag_list").alias("raw"))
    tag = normalize_tag(F.col("raw"))
    return exploded.select("concept", tag.alias("tag"), "updated_at").where(
        F.col("tag").isNotNull() & (F.col("tag") != "")
    ).distinct()


def assign_concepts(posts: DataFrame, concepts: DataFrame) -> DataFrame:
    """One row per post (with a unique ``id``) and concept that has one of its hashtags."""
    tagged = posts.withColumn("tag", F.explode(F.array_distinct(F.transform("hashtags", normalize_tag))))
    return tagged.join(concepts.select("tag", "concept").distinct(), "tag").dropDuplicates(["id", "concept"]).drop("tag")


def tracked_terms(posts: DataFrame, concepts: DataFrame) -> DataFrame:
    """(id, matched_terms): the tags that occur as whole words of a post's text, sorted; posts without any have no row."""
    words = posts.select("id", F.explode(F.array_distinct(unicode_word_split(F.col("text")))).alias("tag"))
    return words.join(concepts.select("tag").distinct(), "tag").groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("matched_terms"))


def flat_post_json(df: DataFrame) -> Column:
    """The flat post as one JSON object (nulls written as null)."""
    return F.to_json(
        F.struct(
            "id",
            "geo",
            "text",
            "user_id",
            "hashtags",
            F.col("created_at_text").alias("timestamp"),
            "screen_name",
        ),
        {"ignoreNullFields": "false"},
    )


def published_posts(feed: DataFrame) -> DataFrame:
    """Typed rows of published messages: ``key`` holds the message number, ``value`` what :func:`flat_post_json` wrote."""
    p = feed.select(F.col("key").cast("string").cast("long").alias("msg_offset"), F.from_json(F.col("value").cast("string"), FLAT_POST).alias("p"))
    return p.select(
        "msg_offset", "p.id", post_time(F.col("p.timestamp")).alias("created_at"), "p.text", "p.user_id", "p.screen_name", "p.hashtags", "p.geo"
    )


def window_totals(matched: DataFrame, time_col: str, width: str = "60 seconds") -> DataFrame:
    """Sum of sentiment and number of posts per concept and tumbling window."""
    return matched.where(F.col(time_col).isNotNull()).groupBy(F.window(time_col, width).alias("w"), "concept").agg(
        F.sum("sentiment").cast("long").alias("sentiment"), F.count(F.lit(1)).cast("long").alias("n_posts")
    ).select("concept", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "n_posts")


def tag_candidates(posts: DataFrame, concepts: DataFrame) -> DataFrame:
    """Hashtags used beside a concept's tags but missing from its list.

    ``posts`` has id (unique) and hashtags, ``concepts`` the current tags as
    :func:`current_concepts` gives them.  ``share`` is the part of a hashtag's
    posts that match the concept; near 1, it likely belongs there.
    """
    tags = posts.select("id", F.explode(F.array_distinct(F.transform("hashtags", normalize_tag))).alias("hashtag")).where("hashtag <> ''")
    own = concepts.select("concept", F.col("tag").alias("hashtag")).distinct()
    matched = tags.join(own, "hashtag").select("id", "concept").distinct()
    beside = matched.join(tags, "id").join(own, ["concept", "hashtag"], "left_anti")
    every = tags.groupBy("hashtag").agg(F.count("*").alias("n_tag_posts"))
    return beside.groupBy("concept", "hashtag").agg(F.count("*").alias("n_posts")).join(every, "hashtag").select(
        "concept", "hashtag", "n_posts", "n_tag_posts", (F.col("n_posts") / F.col("n_tag_posts")).alias("share")
    )
