"""Imports of file trees, tables for SQL, and small reports; files and rows are made up unless read from a table."""

import datetime as dt

import pytest
from tessera.plans import catalog, click, posts
from tessera.sources.tables import NUMERIC_CLICK as NUM


def test_hashtag_report_reads_the_registered_tables(spark, sf0001):
    report = {r.hashtag: r for r in catalog.hashtag_sentiment_report(spark, sf0001).collect()}
    assert sum(r.n_posts for r in report.values()) == posts.post_hashtags(spark, sf0001).count()
    assert all(r.n_positive + r.n_negative <= r.n_posts and r.mean_sentiment == r.sentiment / r.n_posts for r in report.values())
    counts = {name: spark.table(f"tessera.{name}").count() for name in ("sentiment", "hashtag", "summary", "tweets")}
    assert counts["sentiment"] == posts.kept_posts(spark, sf0001).count()
    catalog.drop_tables(spark, ["sentiment"])
    assert set(catalog.publish_feed_results(spark, sf0001)) == set(counts)
    assert {name: spark.table(f"tessera.{name}").count() for name in counts} == counts
    catalog.drop_tables(spark, list(counts))


def test_scaled_columns_reach_both_ends(spark, sf0001):
    rows = click.minmax_scale(spark, sf0001).toPandas()
    assert len(rows) == click.clicks(spark, sf0001).select(click.KEY).distinct().count()
    for c in NUM:
        assert rows[c].isna().all() or (rows[c].min(), rows[c].max()) == (pytest.approx(0), pytest.approx(1))
