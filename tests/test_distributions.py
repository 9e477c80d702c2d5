"""Histograms, text lengths and missing patterns against values worked out by hand."""

from __future__ import annotations

import pytest

from tablelens.operators import distribution as D


def test_histogram_bins(spark):
    xs = [0.0, 1.0, 1.0, 2.0, 8.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(x, 5, None) for x in xs], "a double, same int, none double")
    got = {(r["column_name"], r["kind"], r["bin"]): (r["lower"], r["upper"], r["count"]) for r in D.numeric_histogram(df, bins=4).collect()}
    assert got == {
        ("a", "width", 0): (0.0, 2.0, 3),
        ("a", "width", 1): (2.0, 4.0, 1),
        ("a", "width", 2): (4.0, 6.0, 0),
        ("a", "width", 3): (6.0, 8.0, 1),
        ("a", "quantile", 0): (0.0, 1.0, 1),
        ("a", "quantile", 1): (1.0, 2.0, 2),
        ("a", "quantile", 2): (2.0, 8.0, 2),
        ("same", "width", 0): (5.0, 5.0, 8),
        ("same", "quantile", 0): (5.0, 5.0, 8),
    }


def test_text_lengths(spark):
    df = spark.createDataFrame([("a  bc", None), ("", None), ("　 ", None), ("日本\U0001f600 x", None), (None, None)], "t string, none string")
    got = {(r["column_name"], r["unit"]): r for r in D.text_lengths(df).collect()}
    chars, words, none = got["t", "characters"], got["t", "words"], got["none", "words"]
    assert (chars["non_null_count"], chars["min_length"], chars["max_length"], chars["mean"], chars["median"]) == (4, 0, 5, 3.0, 3.5)
    assert (words["min_length"], words["max_length"], words["mean"], words["stddev"]) == (0, 2, 1.0, 1.1547)
    assert none["non_null_count"] == 0 and none["min_length"] is None and none["stddev"] is None


def test_missing_patterns(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, None), (None, "")], "a double, b string")
    got = {tuple(r) for r in D.missing_patterns(df).collect()}
    assert got == {("", 0, 1, 25.0), ("a,b", 2, 2, 50.0), ("a", 1, 1, 25.0)}
