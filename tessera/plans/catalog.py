"""Register source and result tables for ad hoc SQL and describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir, table_path
from tessera.streaming import posts as feed

SOURCE_TABLES = [
    "click_log", "post_stream", "concept_tags", "sentiment_lexicon", "word_lists", "comments",
    "comment_scores", "campaign_sends", "campaign_gifts", "donor_profiles", "metric_files",
]


DATABASE = "tessera"  # a database of its own: no table of a user is ever replaced


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Create (or re-create) a catalog table over each Parquet file so plain SQL can query it."""
    names = names or SOURCE_TABLES
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.{name}")
        spark.sql(f"CREATE TABLE {DATABASE}.{name} USING parquet LOCATION '{table_path(root, name)}'")
    return names


def publish_results(spark: SparkSession, results: dict[str, DataFrame]) -> list[str]:
    """Write results and register them by name, in place of earlier ones of that name.

    A table shows the rows as they stand; publish again to show later ones.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name, rows in results.items():
        path = f"{job_dir(spark, 'published', fresh=True)}/{name}"
        rows.write.parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.{name}")
        spark.sql(f"CREATE TABLE {DATABASE}.{name} USING parquet LOCATION '{path}'")
    return list(results)


def publish_feed_results(spark: SparkSession, root: str, out_dir: str | None = None) -> list[str]:
    """Run the feed's jobs over what has landed and register their tables: sentiment, hashtag, summary and tweets."""
    out_dir = out_dir or job_dir(spark, "feed-results", fresh=True)
    feed.sentiment_details(spark, root, root, f"{out_dir}/details")
    feed.concept_sentiment(spark, root, root, f"{out_dir}/concepts")
    feed.archive(spark, root, f"{out_dir}/archive")
    return publish_results(
        spark,
        {
            "sentiment": feed.read_details(spark, f"{out_dir}/details"),
            "hashtag": feed.read_post_hashtags(spark, f"{out_dir}/details"),
            "summary": feed.read_concept_sentiment(spark, f"{out_dir}/concepts"),
            "tweets": feed.read_archive(spark, f"{out_dir}/archive"),
        },
    )


# How people feel about each hashtag, from the registered tables.
HASHTAG_SENTIMENT_SQL = """
SELECT hashtag,
       count(*) AS n_posts,
       sum(sentiment) AS sentiment,
       sum(sentiment) / count(*) AS mean_sentiment,
       count_if(sentiment > 0) AS n_positive,
       count_if(sentiment < 0) AS n_negative
FROM {database}.hashtag JOIN {database}.sentiment USING (tweet_id)
GROUP BY hashtag
"""


def hashtag_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts of each hashtag and their sentiment, answered in SQL from the feed's result tables."""
    publish_feed_results(spark, root)
    return spark.sql(HASHTAG_SENTIMENT_SQL.format(database=DATABASE))


def drop_tables(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.{name}")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns, simple type strings and full row counts of catalog tables.

    Row counts are one aggregation per table (Parquet answers a bare count
    from file footers); the column list comes from the catalog.
    """
    cols = []
    counts = None
    for name in names:
        table = spark.table(f"{DATABASE}.{name}")
        cols += [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)]
        c = table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("n_rows"))
        counts = c if counts is None else counts.unionByName(c)
    schema = spark.createDataFrame(cols, "table_name string, position int, column_name string, data_type string")
    return schema.join(counts, "table_name")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return describe_tables(spark, register_tables(spark, root)).select(
        "table_name", "position", "column_name", "data_type", "n_rows"
    )
