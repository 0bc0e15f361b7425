"""Text column expressions: ASCII folding, tokenising and sentence splitting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# maximal runs of Unicode letters, digits and underscore, two or more long
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def ascii_only(c: Column) -> Column:
    """Delete every code point at or above 128; null stays null."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def without_accents(c: Column, how: str) -> Column:
    """Decompose text (NFKD), then drop combining marks ('unicode') or all that is not ASCII ('ascii').

    Spark has no normal forms, so this is a vectorized Python function.
    """
    if how not in ("unicode", "ascii"):
        raise ValueError(f"unknown way to strip accents: {how}")

    @F.pandas_udf("string")
    def strip(texts: pd.Series) -> pd.Series:
        plain = texts.str.normalize("NFKD")
        if how == "ascii":
            return plain.str.replace(r"[^\x00-\x7F]", "", regex=True)
        return plain.map(lambda t: "".join(ch for ch in t if not unicodedata.combining(ch)), na_action="ignore")

    return strip(c)


def word_tokens(c: Column, lowercase: bool = True) -> Column:
    """Tokens as a vectoriser's default pattern finds them, repeats kept, in order."""
    text = F.lower(c) if lowercase else c
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_RUN), 0), F.array().cast("array<string>"))


def unicode_word_split(c: Column) -> Column:
    """Lower-case and split at every character that is not a letter, digit or underscore."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}_]+"), lambda t: t != "")


def sentences(c: Column) -> Column:
    """Split at each run of '.', '!' or '?'."""
    return F.split(c, r"[.!?]+")


def sentence_tokens(c: Column) -> Column:
    """Maximal runs of ASCII letters, digits and apostrophes, lower-cased."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"[a-z0-9']+"), 0)


def trimmed(c: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_tag(c: Column) -> Column:
    """Trim white space, drop one leading '#', lower-case."""
    return F.lower(F.regexp_replace(trimmed(c), r"^#", ""))
