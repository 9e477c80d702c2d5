"""Plan shape: pruned scans, no Python in exact operators, scans independent of width."""

from __future__ import annotations

from tablelens.operators import classify as C
from tablelens.operators import longform as LF
from tablelens.operators import missing as M
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.operators.quantiles import by_range, exact_quantiles
from tablelens.functions import types as ty


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_column_profile_reads_only_that_column(spark, sf001):
    df = spark.read.parquet(f"{sf001}/purchases.parquet")
    plan = _plan(M.missing_values(df, ["price"]))
    scans = _scans(plan)
    assert scans and all("ReadSchema: struct<price:double>" in s for s in scans)


def test_numeric_frequency_scans_once_per_key_type(spark, sf001):
    df = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    cols = ty.numeric_columns(df)
    scans = _scans(_plan(LF.numeric_freq(df, cols)))
    # bigint keys (integers, tinyints, booleans) and double keys (income): two scans
    # whatever the number of columns.
    assert len(scans) == 2


def test_counts_are_one_scan_with_partial_aggregation(spark, sf001):
    df = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    plan = _plan(C.column_facts(df))
    assert len(_scans(plan)) == 1
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_operators_run_no_python(spark, sf001):
    df = spark.read.parquet(f"{sf001}/lineitem.parquet")
    for out in (N.numeric_summary(df), P.profile(df), M.missing_overview(df)):
        plan = _plan(out)
        assert "Python" not in plan, plan


def test_outlier_rows_are_a_pushed_down_filter(spark, sf001):
    df = spark.read.parquet(f"{sf001}/events.parquet")
    out = N.outliers(df, "value", ["event_id", "value"])
    plan = _plan(out)
    assert "Exchange" not in plan and "Join" not in plan
    scan = _scans(plan)[0]
    assert "PushedFilters: [Or(LessThan(value," in scan


def _below(plan: str, node: str) -> list[str]:
    """Every line of a plan that stands below a node of this kind."""
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    found, above = [], None
    for line in plan.splitlines():
        if above is not None and depth(line) > above:
            found.append(line)
        else:
            above = depth(line) if line.lstrip(" :+-").startswith(node) else None
    return found


def test_quantiles_sort_rows_before_ranks_are_joined(spark):
    freq = by_range(spark.range(100).selectExpr("id % 3 AS k", "CAST(id AS double) AS x", "1L AS cnt"), ["k"])
    for out in (exact_quantiles(freq, ["k"]), N.freq_statistics(freq, ["k"], {"median": 0.5})):
        below = _below(_plan(out), "Window")
        assert below and not [line for line in below if "Join" in line]
