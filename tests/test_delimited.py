"""Text files read back as they were written; all rows are made up."""

import datetime as dt

from pyspark.sql import types as T

from tessera.plans import click
from tessera.sources import delimited

ODD_TEXTS = ["", " a ", "a\tb", "a\nb", "a\r\nb", "\r", "\\", "\\t", "\\\\n", 'say "x", y', '"', "'", ",", "é漢🙂", "\\\t\\", "#x", "NaN", "null"]


def test_escaped_lines_round_trip(spark, tmp_path):
    schema = "n int, x double, s string, last string"
    rows = [(i, 0.1 * i, s, s) for i, s in enumerate(ODD_TEXTS)] + [(None, None, None, None), (7, float("inf"), "a", "b"), (7, float("inf"), "a", "b")]
    delimited.write_escaped_lines(spark.createDataFrame(rows, schema), f"{tmp_path}/t")
    back = delimited.read_escaped_lines(spark, f"{tmp_path}/t", T.StructType.fromDDL(schema)).collect()
    want = [(n, x, s or "", t or "") for n, x, s, t in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)


def test_escaped_lines_keep_nan_apart_from_null(spark, tmp_path):
    delimited.write_escaped_lines(spark.createDataFrame([(float("nan"),), (None,)], "x double"), f"{tmp_path}/t")
    back = [r.x for r in delimited.read_escaped_lines(spark, f"{tmp_path}/t", T.StructType.fromDDL("x double")).collect()]
    assert None in back and any(x is not None and x != x for x in back)


def test_quoted_files_round_trip(spark, tmp_path):
    schema = "s string, t timestamp, b boolean, last string"
    moment = dt.datetime(2018, 11, 27, 15, 0, 1, 123456)
    rows = [(s, moment, True, s) for s in ODD_TEXTS] + [(None, None, None, None), ("  ", moment, False, "   ")]
    delimited.write_quoted_files(spark.createDataFrame(rows, schema), f"{tmp_path}/t")
    back = delimited.read_quoted_files(spark, f"{tmp_path}/t", T.StructType.fromDDL(schema), missing=("   ",)).collect()
    want = [(s or None, t, b, None if u in ("", "   ") else u) for s, t, b, u in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)


def test_prepared_clicks_read_back_equal(spark, sf0001, tmp_path):
    filled = click.data_preparation(spark, sf0001, str(tmp_path))
    back = delimited.read_escaped_lines(spark, f"{tmp_path}/rows", filled.schema)
    assert back.count() == filled.count()
    assert back.exceptAll(filled).isEmpty()
