"""Prepare a document corpus for training, from raw documents to packed tokens.

Every stage works on all that the stage before kept.  A stage takes the
session, its documents and the folder of tables; all but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.packing import TOKENIZER_FILE, pack, read_tokenizer
from tessera.llm.pseudonyms import pseudonymize, session_key
from tessera.llm.quality import graded
from tessera.llm.repeated_passages import remove_repeats
from tessera.session import stored, table_path

SHARED_PASSAGE = 50


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars, if there is one, counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier toxic or poor than good, as the labels table teaches."""
    return graded(docs, spark.read.parquet(table_path(root, "labels"))).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and those without id."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id").hint("merge")  # grows with the corpus: no broadcast
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return _same_columns(remove_repeats(docs, SHARED_PASSAGE), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return _same_columns(pseudonymize(docs, session_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack(docs, read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-pipeline")
    return docs
