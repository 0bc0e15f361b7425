"""Declared schemas of the source tables and a reader that applies them.

Reading with a declared schema skips inference, fixes column types for every
job and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import table_path

NUMERIC_CLICK = [f"int_{i}" for i in range(1, 14)]
CATEGORICAL_CLICK = [f"categ_{i}" for i in range(1, 27)]
LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]

CLICK_LOG = T.StructType(
    [T.StructField("impression_id", T.LongType()), T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_CLICK]
    + [T.StructField(c, T.StringType()) for c in CATEGORICAL_CLICK]
)

POST_STREAM = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CONCEPT_TAGS = T.StructType(
    [
        T.StructField("concept", T.StringType()),
        T.StructField("hashtag_list", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("weight", T.IntegerType())]
)

WORD_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("gloss", T.StringType()),
    ]
)

WORD_FORMS = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("stop_word", T.BooleanType()),
    ]
)

COMMENTS = T.StructType(
    [T.StructField("comment_id", T.StringType()), T.StructField("comment_text", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in LABELS]
)

COMMENT_SCORES = T.StructType(
    [T.StructField("comment_id", T.StringType()), T.StructField("model", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in LABELS]
)

CAMPAIGN_SENDS = T.StructType(
    [
        T.StructField("supporter_id", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("split_name", T.StringType()),
        T.StructField("opened", T.BooleanType()),
        T.StructField("time_sent", T.TimestampType()),
        T.StructField("unsubscribed", T.BooleanType()),
        T.StructField("bounce_category", T.StringType()),
    ]
)

CAMPAIGN_GIFTS = T.StructType(
    [
        T.StructField("supporter_id", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("conversion_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

DONOR_PROFILES = T.StructType(
    [
        T.StructField("constituent_uuid", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("home_state", T.StringType()),
        T.StructField("program_track", T.StringType()),
        T.StructField("preferred_channel", T.StringType()),
        T.StructField("cohort_year", T.DoubleType()),
        T.StructField("last_gift_date", T.StringType()),
        T.StructField("last_gift_amount", T.DoubleType()),
        T.StructField("gift_count", T.DoubleType()),
        T.StructField("months_since_last_donation", T.DoubleType()),
        T.StructField("sybunt_indicator", T.DoubleType()),
        T.StructField("lybunt_indicator", T.DoubleType()),
        T.StructField("never_donator", T.DoubleType()),
    ]
)

METRIC_FILES = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("content", T.StringType())]
)

SCHEMAS = {
    "click_log": CLICK_LOG,
    "post_stream": POST_STREAM,
    "concept_tags": CONCEPT_TAGS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "word_lists": WORD_LISTS,
    "word_forms": WORD_FORMS,
    "comments": COMMENTS,
    "comment_scores": COMMENT_SCORES,
    "campaign_sends": CAMPAIGN_SENDS,
    "campaign_gifts": CAMPAIGN_GIFTS,
    "donor_profiles": DONOR_PROFILES,
    "metric_files": METRIC_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as an unbounded stream of newly landing Parquet files.

    ``root`` may hold the table as one file or as a folder of files; new files
    matching the table's name are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parq*")


FEED_MESSAGE = "key string, value string"
# without these, comma-separated files change quotes, backslashes and outer blanks
FEED_OPTIONS = {
    "csv": {"escape": '"', "quoteAll": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
}


def feed_options(form: str, options: dict[str, str] | None) -> dict[str, str]:
    """Options of a feed's format, with those that keep its texts unchanged."""
    return FEED_OPTIONS.get(form, {}) | (options or {})


def stream_feed(spark: SparkSession, form: str, options: dict[str, str] | None = None, schema: str | None = FEED_MESSAGE) -> DataFrame:
    """A feed of keyed messages as a stream, in any format that Spark reads.

    ``options`` say where it is (``path`` for files).  ``schema`` is declared
    for files; pass None for sources that bring their own, as Kafka does.
    """
    reader = spark.readStream.format(form).options(**feed_options(form, options))
    return (reader.schema(schema) if schema else reader).load()
