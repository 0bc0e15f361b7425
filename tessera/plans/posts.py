"""Batch jobs over the post feed: decoded posts, scores, concepts and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import posts as po
from tessera.session import job_dir
from tessera.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return po.decode_messages(read_table(spark, root, "post_stream"))


def flat_posts(spark: SparkSession, root: str, internal: bool = False) -> DataFrame:
    """One row per distinct post id, from its first arrival."""
    first = po.first_arrivals(messages(spark, root))
    return first if internal else first.select(*po.POST_COLUMNS)


def kept_posts(spark: SparkSession, root: str, internal: bool = False) -> DataFrame:
    """English, non-empty, tagged posts."""
    posts = flat_posts(spark, root, internal=True).where(po.is_kept())
    return posts if internal else posts.select(*po.POST_COLUMNS)


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return kept_posts(spark, root).select(
        F.col("id").cast("string").alias("tweet_id"), F.explode(F.array_distinct("hashtags")).alias("hashtag")
    )


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return po.score_sentiment(kept_posts(spark, root), read_table(spark, root, "sentiment_lexicon"))


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).select("id", "created_at", "sentiment", "n_sentences")


def current_concepts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Latest tag list per concept, written as the keyed concepts table."""
    out_path = out_path or f"{job_dir(spark, 'posts', fresh=True)}/concepts"
    po.current_concepts(read_table(spark, root, "concept_tags")).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _concepts(spark: SparkSession, root: str) -> DataFrame:
    return po.current_concepts(read_table(spark, root, "concept_tags"))


def assign_concepts(spark: SparkSession, root: str) -> DataFrame:
    return po.assign_concepts(kept_posts(spark, root), _concepts(spark, root)).select("id", "concept", "created_at")


def tag_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that may be missing from the concepts' hand-made lists."""
    return po.tag_candidates(kept_posts(spark, root), _concepts(spark, root))


def track_terms(spark: SparkSession, root: str) -> DataFrame:
    return po.tracked_terms(flat_posts(spark, root), _concepts(spark, root))


def concept_sentiment(spark: SparkSession, root: str, by: str = "created_at", width: str = "60 seconds") -> DataFrame:
    """Sentiment totals per concept and window of ``by`` (event time or first arrival)."""
    matched = po.assign_concepts(_scored(spark, root), _concepts(spark, root))
    return po.window_totals(matched, by, width)


def concept_sentiment_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    return concept_sentiment(spark, root, by="arrived_at")


def preview_latest(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n newest kept posts (a top-k: each partition keeps n before the final merge)."""
    top = kept_posts(spark, root).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())  # n rows only
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *po.POST_COLUMNS)


def word_counts(spark: SparkSession, root: str, width: str = "2 seconds") -> DataFrame:
    """Space-split words of every post per event-time window (batch form of the stream job)."""
    posts = flat_posts(spark, root).where(F.col("created_at").isNotNull())
    words = posts.select(F.window("created_at", width).alias("w"), F.explode(F.split("text", " ", -1)).alias("word"))
    return words.groupBy("w", "word").agg(F.count(F.lit(1)).cast("long").alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def message_counts(spark: SparkSession, root: str, width: str = "15 seconds") -> DataFrame:
    raw = read_table(spark, root, "post_stream")
    return raw.groupBy(F.window("arrived_at", width).alias("w")).agg(F.count(F.lit(1)).cast("long").alias("n_messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages"
    )


# --- streaming jobs, run to completion over the feed as it stands ---------

def _stream_dir(spark: SparkSession, job: str) -> str:
    return job_dir(spark, job, fresh=True)


def stream_concept_sentiment(spark: SparkSession, root: str) -> DataFrame:
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "stream_concept_sentiment")
    sp.concept_sentiment(spark, root, root, out)
    return sp.read_concept_sentiment(spark, out)


def stream_sentiment_details(spark: SparkSession, root: str) -> DataFrame:
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "stream_sentiment_details")
    sp.sentiment_details(spark, root, root, out)
    return sp.read_details(spark, out)


def archive_post_stream(spark: SparkSession, root: str) -> DataFrame:
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "archive_post_stream")
    sp.archive(spark, root, out)
    return sp.read_archive(spark, out)


def post_feed_relay(spark: SparkSession, root: str, form: str = "json") -> DataFrame:
    """Publish the accepted posts as files of a format, then read them back as a stream of typed rows."""
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "post_feed_relay")
    sp.publish(spark, root, f"{out}/checkpoint_publish", form, {"path": f"{out}/feed"})
    sp.relay(spark, out, form, {"path": f"{out}/feed"})
    return sp.read_relay(spark, out)


def stream_word_counts(spark: SparkSession, root: str) -> DataFrame:
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "stream_word_counts")
    sp.word_counts(spark, root, out)
    return sp.read_word_counts(spark, out)


def stream_message_counts(spark: SparkSession, root: str) -> DataFrame:
    from tessera.streaming import posts as sp

    out = _stream_dir(spark, "stream_message_counts")
    sp.message_counts(spark, root, out)
    return sp.read_message_counts(spark, out)


# Reference SQL (DuckDB dialect) for raw messages per 15-second arrival window, used in tests.
MESSAGE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 15000000) * 15) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 15000000) * 15 + 15) AS window_end,
       count(*) AS n_messages
FROM post_stream
GROUP BY ALL
"""
