"""Delimited text with declared types: exact round trips in two formats.

*Escaped lines* suit large logs.  Fields are separated by tabs; a tab, line
break or backslash inside a field is written as a backslash and a letter, as
Hive and database bulk loaders do.  A row is always one line, so that large
files split over many tasks.

*Quoted files* are the comma-separated exports of office software, with a
header.  A quoted field may span lines, so that one task reads one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, mark in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(mark))
    return text


def _unescaped(text: Column) -> Column:
    def marks(part: Column) -> Column:
        for raw, mark in ESCAPES.items():
            part = F.replace(part, F.lit(mark), F.lit(raw))
        return part

    # between two escaped backslashes, a backslash can only begin a mark
    parts = F.transform(F.split(text, r"\\\\", -1), marks)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def write_escaped_lines(df: DataFrame, path: str) -> None:
    """Write rows as tab-separated lines without header; null is an empty field."""
    fields = [F.coalesce(_escaped(F.col(c).cast("string")), F.lit("")) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.text(path, lineSep="\n")


def read_escaped_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated lines into the columns of ``schema``.

    An empty text field is the empty string, any other empty field null.  A
    field that its type can't hold raises an error; missing last fields count
    as empty.
    """
    fields = spark.read.text(path, lineSep="\n").select(F.split("value", "\t", -1).alias("f"))
    columns = []
    for i, field in enumerate(schema):
        text = F.coalesce(F.get("f", F.lit(i)), F.lit(""))
        typed = _unescaped(text) if isinstance(field.dataType, T.StringType) else F.nullif(text, F.lit("")).cast(field.dataType)
        columns.append(typed.alias(field.name))
    return fields.select(*columns)


def write_quoted_files(df: DataFrame, path: str) -> None:
    """Write comma-separated files with a header, every field quoted; null is an empty field."""
    df.write.csv(
        path, header=True, quoteAll=True, escape='"', nullValue="", emptyValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def read_quoted_files(spark: SparkSession, path: str, schema: T.StructType, missing: tuple[str, ...] = ()) -> DataFrame:
    """Read comma-separated files with a header into the columns of ``schema``.

    An empty field, or one that equals an entry of ``missing``, is null; any
    other text stays as it is.  A field that its type can't hold raises an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = spark.read.schema(texts).csv(
        path, header=True, multiLine=True, escape='"', lineSep="\n", mode="FAILFAST", maxCharsPerColumn=-1,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return raw.select(*[F.when(~F.col(f.name).isin("", *missing), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
