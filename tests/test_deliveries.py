"""Checks and cleaning of deliveries against SQL and plain Python. Small tables are made up for these tests."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.operators.conflicts import record_conflicts
from tablelens.operators.gaps import missing_days
from tablelens.operators.rules import broken_rules, learn_rules
from tablelens.plans import deliveries
from tablelens.plans import expected_sql as Q
from tablelens.sources.tables import job_folder, read_table

from .sql_compare import assert_same, duck

NAN = float("nan")


def plain(value):
    """A value that compares equal exactly where two cells count as the same."""
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    if isinstance(value, dict):
        return frozenset((k, plain(v)) for k, v in value.items())
    return tuple(plain(x) for x in value) if isinstance(value, (list, tuple)) else value


def expected_conflicts(df, key: str) -> set[tuple]:
    names = [c for c in df.columns if c != key]
    rows, by_key = [row.asDict() for row in df.collect()], defaultdict(list)
    for row in rows:
        by_key[row[key]].append([plain(row[c]) for c in names])
    by_key.pop(None, None)
    repeated = len(rows) - len({tuple(plain(v) for v in row.values()) for row in rows})
    many = [held for held in by_key.values() if len(held) > 1]
    return {(c, repeated, len(many), sum(len({row[i] for row in held}) > 1 for held in many)) for i, c in enumerate(names)}


def test_conflicts_of_odd_values(spark, scratch_dir):
    schema = "id int, x double, s string, l array<string>, m map<string,int>, r struct<a:string,b:string>, t timestamp"
    at = datetime.datetime(2024, 5, 1, 12, 0, 0, 1)
    first = (1, None, "a", ["a", "b"], {"x": 1, "y": 2}, (None, "a"), at)
    rows = [
        first, first, (1, NAN, "a", ["a", "b"], {"y": 2, "x": 1}, (None, "a"), at),
        (2, 0.0, "a", ["a, b"], None, ("a", None), at), (2, -0.0, "a ", ["a", "b"], {}, (None, "a"), at + datetime.timedelta(microseconds=1)),
        (3, 1.0, None, [], None, None, None), (3, 1.0, "", [None], None, (None, None), None),
        (4, 1.0, "one", None, None, None, None), (None, 1.0, "p", None, None, None, None), (None, 1.0, "q", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {tuple(row) for row in record_conflicts(df, "id", f"{scratch_dir}/review").collect()}
    assert got == {("x", 2, 3, 0), ("s", 2, 3, 2), ("l", 2, 3, 2), ("m", 2, 3, 1), ("r", 2, 3, 2), ("t", 2, 3, 1)}
    assert sorted(row["id"] for row in spark.read.parquet(f"{scratch_dir}/review").collect()) == [2, 2, 3, 3]
    none = record_conflicts(df.limit(0), "id", f"{scratch_dir}/none").collect()
    assert {tuple(row)[1:] for row in none} == {(0, 0, 0)} and len(none) == 6


@pytest.mark.parametrize("table", ["purchases", "survey_responses", "products"])
def test_conflicts_of_retail_tables(spark, odd_dir, scratch_dir, table):
    df = read_table(spark, odd_dir, table)
    got = {tuple(row) for row in record_conflicts(df, df.columns[0], f"{scratch_dir}/review").collect()}
    assert got == expected_conflicts(df, df.columns[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_days_and_clean_purchases_match_sql(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    assert_same(deliveries.missing_store_days(spark, data_dir), duck(data_dir), Q.MISSING_STORE_DAYS_SQL)
    cleaned = deliveries.clean_purchases(spark, data_dir)
    assert cleaned.columns == read_table(spark, data_dir, "purchases").columns
    assert_same(cleaned, duck(data_dir), Q.CLEAN_PURCHASES_SQL)
    replaced = spark.read.parquet(f"{job_folder(spark, 'clean_purchases', data_dir)}/state=replaced")
    versions = read_table(spark, data_dir, "purchases").select("purchase_id", "recorded_at").distinct().count()
    assert replaced.count() == versions - cleaned.count()


def test_purchases_without_an_answer_are_cleaned_in_many_tasks(spark, test_data_dir, tmp_path):
    data_dir = f"{test_data_dir}/sf0.001"
    unanswered = read_table(spark, data_dir, "purchases").withColumn("satisfaction", F.lit(None).cast("string"))
    unanswered.write.parquet(f"{tmp_path}/purchases.parquet")
    read_table(spark, data_dir, "products").write.parquet(f"{tmp_path}/products.parquet")
    sizes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}  # As for large tables.
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        assert len(deliveries.clean_purchases(spark, str(tmp_path)).inputFiles()) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_runs_of_missing_days(spark):
    day = lambda n: datetime.date(2024, 1, n)
    seen = spark.createDataFrame([(1, day(3)), (1, day(3)), (1, day(10)), (2, day(1)), (9, day(5)), (None, day(5)), (1, None), (4, day(2))], "k int, day date")
    expected = spark.createDataFrame([(1, None), (2, day(9)), (3, day(11)), (4, day(2)), (None, None)], "k int, since date")
    got = {tuple(row) for row in missing_days(seen, expected, "k", day(1), day(10)).collect()}
    assert got == {(1, day(1), day(2), 2), (1, day(4), day(9), 6), (2, day(9), day(10), 2), (4, day(3), day(10), 8)}


def test_rules_are_learnt_and_checked(spark):
    schema = "id long, x double, label string, note string, never string, r struct<a:int>"
    long = "long text " * 20
    good = [(2**60 + i, v, s, f"note {i}", None, (None,)) for i, (v, s) in enumerate([(1.5, "a"), (NAN, "a"), (-2.0, long), (None, "b ")])]
    new = [(2**60, 0.0, "a", "x", None, None), (2**60 + 4, 1.6, "A", None, "v", (1,)), (None, NAN, long + "!", "z", None, (1,)), (2**60, -2.0, None, "z", None, (1,))]
    rules = learn_rules(spark.createDataFrame(good, schema), known_values=3)
    assert {(r.column_name, r.kind, r.lower, r.upper) for r in rules} == {
        ("id", "filled", None, None), ("label", "filled", None, None), ("note", "filled", None, None), ("r", "filled", None, None),
        ("id", "range", float(2**60), float(2**60 + 3)), ("x", "range", -2.0, 1.5), ("label", "known", None, None), ("never", "known", None, None),
    }
    broken = lambda rows: [{tuple(b) for b in row[0]} for row in spark.createDataFrame(rows, schema).select(broken_rules(rules)).collect()]
    assert broken(good) == [set()] * 4
    assert broken(new) == [
        {("r", "filled")},
        {("id", "range"), ("x", "range"), ("label", "known"), ("note", "filled"), ("never", "known")},
        {("id", "filled"), ("label", "known")},
        {("label", "filled")},
    ]
    assert learn_rules(spark.createDataFrame([], schema)) == []


def test_validated_delivery_is_split_whole(spark, odd_dir):
    since = "2025-01-01 00:00:00 UTC"
    counts = deliveries.validate_delivery(spark, odd_dir, since).collect()
    folder = job_folder(spark, "validate_delivery", odd_dir, since)
    accepted, quarantine = (spark.read.parquet(f"{folder}/{name}") for name in ("accepted", "quarantine"))
    purchases = read_table(spark, odd_dir, "purchases")
    assert accepted.columns == purchases.columns
    assert accepted.count() + quarantine.count() == purchases.where("recorded_at >= timestamp'2025-01-01 00:00:00Z'").count()
    assert sum(row["broken_rows"] for row in counts) == quarantine.agg(F.sum(F.size("broken_rules"))).first()[0]
    bounds = next(row for row in counts if (row["column_name"], row["rule"]) == ("quantity", "range"))
    outside = accepted.unionByName(quarantine.drop("broken_rules")).where(~F.col("quantity").between(bounds["lower"], bounds["upper"]))
    assert outside.count() == bounds["broken_rows"]
