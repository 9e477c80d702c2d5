"""Quantiles and statistics read from value ranges equal a full sort on any data."""

from __future__ import annotations

import math
import random
import re
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.operators.quantiles import approx_quantiles, by_range, exact_quantiles


def brute(values, p):
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    if lo == hi:
        return xs[lo]
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def exact(spark, groups):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, x double")
    freq = df.groupBy("g", "x").agg(F.count(F.lit(1)).alias("cnt"))
    return {r["g"]: r for r in exact_quantiles(by_range(freq, ["g"]), ["g"]).collect()}


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(finite, st.sampled_from([0.0, -0.0, 1.0, 2.5, 1e300, -1e-300, 5e-324])), min_size=1, max_size=60))
def test_matches_sorted_positions(spark, values):
    got = exact(spark, {"a": values})["a"]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        want = brute(values, p)
        assert got[name] == pytest.approx(want, rel=1e-12, abs=0) or got[name] == want


def test_many_groups_heavy_values_and_infinities(spark):
    rnd = random.Random(7)
    groups = {
        "hot": [rnd.choice([1.0, 2.0, 3.0]) for _ in range(3000)] + [rnd.expovariate(0.01) for _ in range(500)],
        "wide": [rnd.uniform(-1e12, 1e12) for _ in range(2000)],
        "dense": [1.0 + i * 1e-15 for i in range(500)],
        "inf": [1.0, 2.0, float("inf"), float("-inf"), 3.0],
        None: [5.0, 6.0],
    }
    got = exact(spark, groups)
    for g, xs in groups.items():
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert got[g][name] == brute(xs, p), (g, name)
        assert got[g]["n"] == len(xs)


def test_same_result_with_any_partitioning(spark):
    rnd = random.Random(11)
    xs = [round(rnd.lognormvariate(3, 1), 2) for _ in range(4000)]
    df = spark.createDataFrame([("c", x) for x in xs], "g string, x double")
    answers = set()
    for parts in (1, 3, 16):
        freq = df.repartition(parts).groupBy("g", "x").agg(F.count(F.lit(1)).alias("cnt"))
        r = exact_quantiles(by_range(freq, ["g"]), ["g"]).first()
        answers.add((r["q1"], r["median"], r["q3"]))
    assert len(answers) == 1
    assert answers.pop() == tuple(brute(xs, p) for p in (0.25, 0.5, 0.75))


def test_sketch_rank_error_within_one_percent(spark):
    rnd = random.Random(5)
    xs = [rnd.expovariate(0.01) for _ in range(20000)]
    df = spark.createDataFrame([("c", x) for x in xs], "g string, x double")
    r = approx_quantiles(df, ["g"], "x").first()
    srt = sorted(xs)
    n = len(xs)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        below = sum(1 for v in srt if v < r[name])
        above = sum(1 for v in srt if v > r[name])
        assert below <= p * n + 0.01 * n and above <= (1 - p) * n + 0.01 * n


def test_statistics_across_value_ranges(spark):
    from tablelens.operators.numeric import freq_statistics, modes_from_freq

    rnd = random.Random(19)
    groups = {
        "skewed": [rnd.choice([1.0, 1.0, 1.0, 2.0]) for _ in range(2000)] + [rnd.expovariate(0.1) for _ in range(300)],
        "unique": [float(i) for i in range(300)],
        "ties": [1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 9.0],
        "with_inf": [1.0, 2.0, 3.0, float("inf")],
        "single": [4.0],
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, x double")
    freq = df.groupBy("g", "x").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = by_range(freq, ["g"])
    assert ranged.select("g", "range_id").distinct().count() > len(groups)
    got = {r["g"]: r for r in freq_statistics(ranged, ["g"]).collect()}
    modes_alone = {r["g"]: r for r in modes_from_freq(ranged, ["g"]).collect()}
    for g, xs in groups.items():
        assert got[g]["non_null_count"] == len(xs)
        assert got[g]["distinct_count"] == len(set(xs))
        assert (got[g]["_min"], got[g]["_max"]) == (min(xs), max(xs))
        assert [got[g][q] for q in ("q1", "median", "q3")] == [brute(xs, p) for p in (0.25, 0.5, 0.75)]
        if len(xs) > 1 and math.isfinite(sum(xs)):
            assert got[g]["_mean"] == pytest.approx(statistics.fmean(xs), rel=1e-12)
            assert got[g]["_var"] == pytest.approx(statistics.variance(xs), rel=1e-12)
        counts = {}
        for x in xs:
            counts[x] = counts.get(x, 0) + 1
        top = max(counts.values())
        modes = sorted(x for x, c in counts.items() if c == top)
        assert got[g]["mode_count"] == len(modes)
        assert got[g]["modes"] == (modes if len(modes) <= 5 else [])
        for f in ("mode_count", "mode_frequency", "modes"):
            assert modes_alone[g][f] == got[g][f]
        q1, q3 = brute(xs, 0.25), brute(xs, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[g]["outlier_count"] == sum(1 for x in xs if x < lo or x > hi)


def test_frequency_table_is_never_shuffled_by_group_alone(spark):
    """Without broadcasts, values are dealt by range, and only aggregates by group."""
    from tablelens.operators.numeric import modes_from_freq, outlier_counts

    freq = by_range(spark.range(5000).selectExpr("'c' g", "cast(id as double) x", "1L cnt"), ["g"])
    fences = spark.createDataFrame([("c", 10.0, 20.0)], "g string, lower_fence double, upper_fence double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for out in (exact_quantiles(freq, ["g"]), outlier_counts(freq, fences, ["g"]), modes_from_freq(freq, ["g"])):
            lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
            for place, line in enumerate(lines):
                if "Exchange hashpartitioning" in line and "range_id" not in line:
                    below = lines[place + 1]
                    assert not re.search(r"(Project|Scan|Filter).*\bx#", below), below
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
