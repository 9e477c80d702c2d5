"""Links, correlations, drift, variants, grouped profiles and profile history against plain Python.

Small tables are made up for these tests.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators import running_profile
from tablelens.operators.correlation import numeric_correlations
from tablelens.operators.drift import profile_drift
from tablelens.operators.frequency import top_values
from tablelens.operators.grouped_profile import FIELDS, profile_by_group
from tablelens.operators.links import table_links
from tablelens.operators.profile import profile
from tablelens.operators.variants import label_variants
from tablelens.plans.history import refresh_history
from tablelens.sources.tables import read_table

LONG = "the same long beginning of many texts, well over the length that is grouped as it is: "


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-4)
    return a == b


def assert_profiles_equal(got, expected) -> None:
    """Compare rows by column name in every field; sums may differ in their last digits."""
    expected = {row["column_name"]: row for row in expected}
    assert {row["column_name"] for row in got} == set(expected)
    for row in got:
        for field in FIELDS:
            assert same(row[field], expected[row["column_name"]][field]), (row["column_name"], field)


def test_top_of_long_texts_with_a_common_beginning(spark):
    short = "a" * 64
    columns = {
        "twice": [LONG + "b", LONG + "c", LONG + "b", LONG + "c", LONG + "a", None],
        "once": [LONG + x for x in "fedcba"],
        "short_wins": [short, short + "b", short + "b", short, "z", "z"],
        "accents": ["é" * 60, "é" * 61, "é" * 60, "é" * 61, "zz", "zz"],
        "empty": [None] * 6,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{name} string" for name in columns))
    got = {row["column_name"]: row for row in top_values(df).collect()}
    for name, values in columns.items():
        counts = Counter(v for v in values if v is not None)
        top = min(counts, key=lambda v: (-counts[v], v.encode()), default=None)
        assert (got[name]["top_value"], got[name]["top_count"], got[name]["distinct_count"]) == (top, counts[top] if top is not None else 0, len(counts))


def test_top_values_sort_and_shuffle_no_text(spark, test_data_dir):
    df = top_values(read_table(spark, f"{test_data_dir}/sf0.001", "documents"), ["text", "lang"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "hashpartitioning" in line and "digest" in line]
    assert wide and all("value" not in line for line in wide)


def test_links_between_tables(spark):
    a = spark.createDataFrame([(1, "x", 1.5), (1, LONG, 2.0), (2, "", None), (None, None, 3.0), (2**40, "y ", 4.0)], "k long, t string, d double")
    b = spark.createDataFrame([(1, 2, "X"), (1, 7, "x"), (3, 2, LONG)], "k tinyint, other int, t string")
    got = {(r["from_table"], r["from_column"], r["to_table"], r["to_column"]): tuple(r)[4:] for r in table_links({"a": a, "b": b}).collect()}
    assert got == {
        ("a", "k", "b", "k"): (3, 1, 33.33, 2),
        ("b", "k", "a", "k"): (2, 1, 50.0, 1),
        ("a", "k", "b", "other"): (3, 1, 33.33, 3),
        ("b", "other", "a", "k"): (2, 1, 50.0, 1),
        ("a", "t", "b", "t"): (4, 2, 50.0, 2),
        ("b", "t", "a", "t"): (3, 2, 66.67, 1),
    }
    assert table_links({"a": a.limit(0), "b": b}).count() == 0
    assert table_links({"a": a.select("d"), "b": b.select("k")}).count() == 0


def test_correlations_with_gaps_and_large_offsets(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=500)
    columns = {
        "far": x + 1e9,
        "noisy": x + draw.normal(size=500),
        "gaps": np.where(draw.random(500) < 0.3, np.nan, -2 * x),
        "flat": np.full(500, 0.1),
        "endless": np.where(np.arange(500) == 9, np.inf, x),
        "rare": np.where(np.arange(500) == 3, 1.0, np.nan),
    }
    rows = [tuple(float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns))
    for parts in (1, 7):
        got = {(r["column_a"], r["column_b"]): (r["pair_count"], r["correlation"]) for r in numeric_correlations(df.repartition(parts)).collect()}
        assert len(got) == 15
        for (a, b), (count, r) in got.items():
            both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
            assert count == both.sum()
            if {a, b} & {"flat", "endless", "rare"}:
                assert r is None
            else:
                assert abs(r - np.corrcoef(columns[a][both], columns[b][both])[0, 1]) <= 6e-5
    assert [r["pair_count"] for r in numeric_correlations(df.select("far", "flat").limit(0)).collect()] == [0]


def test_drift_is_symmetric_and_exact(spark):
    big = 2**60
    rows = [(i % 2 == 0, float(i % 7) if i % 3 else None, "ab"[i % 2] if i < 30 else LONG, big + i % 5, i < 20, None) for i in range(60)]
    df = spark.createDataFrame(rows, "late boolean, x double, t string, k long, flag boolean, none string")
    columns = ["x", "t", "k", "flag", "none"]
    got = {r["column_name"]: r for r in profile_drift(df, F.col("late"), columns).collect()}
    swapped = {r["column_name"]: r for r in profile_drift(df, ~F.col("late"), columns).collect()}
    for place, name in enumerate(columns, 1):
        before, after = (Counter(r[place] for r in rows if r[0] == late and r[place] is not None) for late in (False, True))
        values = before.keys() | after.keys()
        assert got[name]["new_value_count"] == len(after.keys() - before.keys())
        assert got[name]["distance"] == swapped[name]["distance"]
        if not values:
            assert got[name]["distance"] is None
            continue
        share = [{v: c[v] / c.total() for v in values} for c in (before, after)]
        if name in ("x", "k"):
            distance = max(abs(sum(share[0][v] - share[1][v] for v in values if v <= t)) for t in values)
        else:
            distance = sum(abs(share[0][v] - share[1][v]) for v in values) / 2
        assert abs(got[name]["distance"] - distance) <= 6e-5
    one_part = profile_drift(df, F.lit(True), ["x"]).first()
    assert one_part["before_null_pct"] is None and one_part["distance"] is None


def test_variants_differ_in_case_blanks_and_accents_only(spark):
    values = ["GOOD ", " good", "good", "good", "pöor", "poor", "", " ", "fine", "a  b", "a\tb", None, LONG, LONG.upper()]
    df = spark.createDataFrame([(v, "poor") for v in values], "v string, other string")
    got = {r["value"]: (r["row_count"], r["preferred_value"]) for r in label_variants(df).collect()}
    assert got == {
        "GOOD ": (1, "good"), " good": (1, "good"), "good": (2, "good"), "pöor": (1, "poor"), "poor": (1, "poor"),
        "": (1, ""), " ": (1, ""), "a  b": (1, "a\tb"), "a\tb": (1, "a\tb"), LONG: (1, LONG.upper()), LONG.upper(): (1, LONG.upper()),
    }


@pytest.mark.parametrize("by", ["store_id", "category"])
def test_grouped_profile_equals_profile_of_each_group(spark, odd_dir, by):
    df = read_table(spark, odd_dir, "purchases")
    columns = ["price", "quantity", "discount", "note", "purchased_at", "purchase_date", "tags", "is_gift", "legacy_code"]
    grouped = profile_by_group(df, by, columns).collect()
    keys = {row[by] for row in grouped}
    assert len(grouped) == len(columns) * len(keys) == len(columns) * df.select(by).distinct().count()
    for key in (sorted(keys - {None})[0], *({None} & keys)):
        rows = df.where(F.col(by).eqNullSafe(F.lit(key)))
        assert_profiles_equal([r for r in grouped if r[by] == key], profile(rows, columns).collect())
    with pytest.raises(ValueError):
        profile_by_group(df, "tags")


def test_history_reads_new_deliveries_only(spark, odd_dir, scratch_dir):
    columns = ["purchase_id", "price", "category", "recorded_at", "discount"]
    df = read_table(spark, odd_dir, "purchases").select(*columns)
    cut = F.lit(datetime.datetime(2024, 10, 1, tzinfo=datetime.timezone.utc))
    first = refresh_history(df.where(F.col("recorded_at") < cut), "recorded_at", scratch_dir).collect()
    months = sorted({row["delivery_month"] for row in first})
    assert months[-1] == "2024-09"
    # Rows of stored months are not read again: a changed copy of them makes no difference.
    changed = df.withColumn("price", F.when(F.col("recorded_at") < cut, -1.0).otherwise(F.col("price")))
    second = refresh_history(changed, "recorded_at", scratch_dir).collect()
    assert sorted(map(repr, refresh_history(df, "recorded_at", scratch_dir).collect())) == sorted(map(repr, second))
    assert [r for r in second if r["delivery_month"] <= "2024-09"] and len(second) > len(first)
    last = max(row["delivery_month"] for row in second)
    assert_profiles_equal([r for r in second if r["delivery_month"] == last], profile(df).collect())
    assert_profiles_equal([r for r in second if r["delivery_month"] == "2024-09"], profile(df.where(F.col("recorded_at") < cut)).collect())


def test_history_reads_each_value_once_however_many_months_follow(spark, scratch_dir, monkeypatch):
    start, months = datetime.datetime(2020, 1, 15), 30
    values = [(start + datetime.timedelta(days=30 * m), m * 40 + i if i % 4 else i, f"{i % 7} {m % 3}") for m in range(months) for i in range(40)]
    df = spark.createDataFrame(values, "recorded_at timestamp_ntz, amount long, note string")
    kept, checkpoint = [], type(df).checkpoint

    def counted(table, *args, **options):
        kept.append(table.count())
        return checkpoint(table, *args, **options)

    monkeypatch.setattr(type(df), "checkpoint", counted)
    history = refresh_history(df, "recorded_at", scratch_dir).collect()
    monkeypatch.undo()
    assert kept and max(kept) <= len(values)
    for month in ("2020-01", "2021-03", max(row["delivery_month"] for row in history)):
        upto = df.where(F.date_format("recorded_at", "yyyy-MM") <= month)
        assert_profiles_equal([row for row in history if row["delivery_month"] == month], profile(upto).collect())


def test_history_over_many_blocks_of_values(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(running_profile, "BLOCK_ROWS", 8)
    start = datetime.datetime(2024, 1, 1)
    values = [(start + datetime.timedelta(days=i % 170), float(i * i % 1013) * (50 if i % 97 == 0 else 1), None if i % 5 else 7.5) for i in range(900)]
    values += [(start + datetime.timedelta(days=100), float("inf"), float("-inf"))]
    df = spark.createDataFrame(values, "recorded_at timestamp_ntz, amount double, flat double")
    history = refresh_history(df, "recorded_at", scratch_dir).collect()
    for month in ("2024-02", "2024-04", max(row["delivery_month"] for row in history)):
        upto = df.where(F.date_format("recorded_at", "yyyy-MM") <= month)
        assert_profiles_equal([row for row in history if row["delivery_month"] == month], profile(upto).collect())
