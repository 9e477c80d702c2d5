"""Jobs whose results are bounds or compositions, checked against exact computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablelens.functions.types import columns_of
from tablelens.operators import frequency as Fq
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.plans import expected_sql as Q
from tablelens.plans import retail, shared

from .sql_compare import duck, rows_of


def _sorted_present(spark, data_dir, table, col):
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    xs = [r[0] for r in df.select(F.col(col).cast("double")).where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).collect()]
    return sorted(xs)


def _rank_ok(xs, v, p):
    n = len(xs)
    below = sum(1 for x in xs if x < v)
    above = sum(1 for x in xs if x > v)
    return below <= p * n + 0.01 * n and above <= (1 - p) * n + 0.01 * n


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {r["column_name"]: r for r in P.column_counts(spark.read.parquet(f"{odd_dir}/purchases.parquet")).collect()}
    for r in retail.approx_distinct_counts(spark, odd_dir).collect():
        d = exact[r["column_name"]]["distinct_count"]
        assert abs(r["distinct_estimate"] - d) <= 0.05 * d
        assert (r["distinct_estimate"] == 0) == (d == 0)
        assert r["non_null_count"] == exact[r["column_name"]]["non_null_count"]


def test_approx_quartiles_within_one_percent_rank(spark, odd_dir):
    for r in retail.approx_quartiles(spark, odd_dir).collect():
        xs = _sorted_present(spark, odd_dir, r["table_name"], r["column_name"])
        assert r["non_null_count"] == len(xs)
        assert r["q1"] <= r["median"] <= r["q3"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(xs, r[name], p), (r["column_name"], name)


def test_approx_store_quartiles_within_one_percent_rank(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    prices = {}
    for row in df.select("store_id", "price").collect():
        if row["price"] is not None and row["price"] == row["price"]:
            prices.setdefault(row["store_id"], []).append(row["price"])
    out = retail.approx_price_quartiles_by_store(spark, odd_dir).collect()
    assert len(out) == df.select("store_id").distinct().count()
    for r in out:
        xs = sorted(prices.get(r["store_id"], []))
        assert r["non_null_count"] == len(xs)
        if not xs:
            assert r["median"] is None
            continue
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(xs, r[name], p)


def test_approx_top_values_bounds(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    got = {(r["column_name"], r["value"]): r for r in retail.approx_top_values(spark, odd_dir).collect()}
    for col in ["category", "satisfaction", "payment", "store_id", "customer_id"]:
        counts = {str(r[0]): r[1] for r in df.where(F.col(col).isNotNull()).groupBy(col).count().collect()}
        n = sum(counts.values())
        for value, c in counts.items():
            if c >= 0.01 * n:
                assert (col, value) in got, (col, value)
            if (col, value) in got:
                est = got[(col, value)]["count_estimate"]
                assert c >= 0.005 * n and abs(est - c) <= 0.001 * n


def test_approx_summary_close_to_exact(spark, odd_dir):
    exact = {r["column_name"]: r for r in retail.numeric_summary(spark, odd_dir).collect()}
    for r in retail.approx_numeric_summary(spark, odd_dir).collect():
        e = exact[r["column_name"]]
        assert r["non_null_count"] == e["non_null_count"] and r["mean"] == e["mean"]


def test_table_profile_agrees_with_parts(spark, sf001):
    prof = {r["column_name"]: r for r in retail.table_profile(spark, sf001).collect()}
    counts = {r["column_name"]: r for r in retail.column_counts(spark, sf001).collect()}
    summary = {r["column_name"]: r for r in retail.numeric_summary(spark, sf001).collect()}
    tops = {r["column_name"]: r for r in retail.top_values(spark, sf001).collect()}
    diag = {r["column_name"]: r for r in retail.column_diagnosis(spark, sf001).collect()}
    assert list(prof) == list(counts)
    for name, p in prof.items():
        c = counts[name]
        assert (p["row_count"], p["null_count"], p["null_pct"], p["distinct_count"]) == (
            c["row_count"], c["null_count"], c["null_pct"], c["distinct_count"])
        assert (p["variable_type"], p["severity"]) == (diag[name]["variable_type"], diag[name]["severity"])
        if name in summary:
            for f in ("mean", "median", "stddev", "q1", "q3", "iqr", "outlier_pct", "skewness", "kurtosis"):
                assert p[f] == summary[name][f], (name, f)
        if name in tops:
            assert (p["top_value"], p["top_count"], p["top_pct"]) == (
                tops[name]["top_value"], tops[name]["top_count"], tops[name]["top_pct"])


def test_lineitem_profile_matches_sql_parts(spark, sf001):
    prof = {r["column_name"]: r for r in shared.lineitem_profile(spark, sf001).collect()}
    con = duck(sf001)
    for row in con.sql(Q.LINEITEM_NUMERIC_SUMMARY_SQL).fetchall():
        p = prof[row[0]]
        assert (p["non_null_count"], p["mean"], p["median"], p["q1"], p["q3"]) == (row[1], row[2], row[3], row[6], row[7])
    assert prof["l_shipdate"]["variable_type"] == "temporal"
    assert prof["l_returnflag"]["variable_type"] == "categorical_nominal"


def test_column_and_numeric_profiles(spark, sf001):
    col = retail.column_profile(spark, sf001).collect()
    assert [r["column_name"] for r in col] == ["price"]
    full = {r["column_name"]: r for r in retail.table_profile(spark, sf001).collect()}
    assert col[0].asDict() == full["price"].asDict()
    num = retail.numeric_profile(spark, sf001).collect()
    assert [r["column_name"] for r in num] == [
        "purchase_id", "store_id", "customer_id", "product_id", "price", "quantity", "discount", "is_gift"]


def test_column_types_from_schema(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in retail.column_types(spark, sf001).collect()}
    assert rows[("purchases", "discount")]["storage_type"] == "decimal(5,2)"
    assert rows[("purchases", "shipping")]["storage_type"] == "struct<city:string,postcode:string,floor:int>"
    assert rows[("purchases", "recorded_at")]["type_family"] == "temporal"
    assert rows[("survey_responses", "q01")]["storage_type"] == "tinyint"
    assert rows[("survey_responses", "extra")]["type_family"] == "unsupported"
    assert rows[("products", "thumbnail")]["type_family"] == "categorical"
    assert rows[("products", "discontinued")]["type_family"] == "numeric"
    assert len(rows) == 20 + 39 + 12 + 11


def test_catalog_refresh_replaces_and_keeps(spark, odd_dir, scratch_dir):
    store = os.path.join(scratch_dir, "profile")
    full = retail.refresh_catalog(spark, odd_dir, retail.RETAIL_TABLES, store)
    assert full.count() == 82
    # A narrower stores table replaces all of its earlier rows; other tables stay.
    narrow = os.path.join(scratch_dir, "narrow")
    spark.read.parquet(f"{odd_dir}/stores.parquet").select("store_id", "city").write.parquet(f"{narrow}/stores.parquet")
    after = retail.refresh_catalog(spark, narrow, ["stores"], store).collect()
    per_table = {}
    for r in after:
        per_table[r["table_name"]] = per_table.get(r["table_name"], 0) + 1
    assert per_table == {"purchases": 20, "survey_responses": 39, "products": 12, "stores": 2}
    # Rerunning the same refresh (as after a stop) rewrites the partition, adding nothing.
    again = retail.refresh_catalog(spark, narrow, ["stores"], store).collect()
    assert rows_of(again) == rows_of(after)


def test_outlier_laws(spark, sf001):
    share = {r["column_name"]: r for r in N.outlier_share(spark.read.parquet(f"{sf001}/events.parquet"), ["value"]).collect()}
    assert shared.events_outliers(spark, sf001).count() == share["value"]["outlier_count"]
    rows = retail.outlier_rows(spark, sf001)
    assert rows.where(F.col("price").isNull()).count() == 0
    fences = rows.select("lower_fence", "upper_fence").distinct().collect()
    assert len(fences) == 1


def test_value_count_laws(spark, odd_dir):
    vc = retail.value_counts(spark, odd_dir)
    totals = {r["column_name"]: r["s"] for r in vc.groupBy("column_name").agg(F.sum("value_count").alias("s")).collect()}
    present = {r["column_name"]: r["non_null_count"] for r in Fq.top_values(
        spark.read.parquet(f"{odd_dir}/purchases.parquet"), list(totals)).collect()}
    assert totals == present
    dv = retail.distinct_values(spark, odd_dir)
    assert dv.count() == dv.distinct().count()


def test_profile_all_tables_writes_one_row_per_column(spark, sf001):
    out = retail.profile_all_tables(spark, sf001)
    assert out.count() == 82
    assert out.select("table_name", "column_name").distinct().count() == 82
