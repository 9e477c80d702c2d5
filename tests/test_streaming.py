"""Running profiles over a growing folder of files equal the batch result over all files.

The folder receives the odd purchases and survey rows in two phases; every job runs
after the first phase, stops, and resumes from its checkpoint after the second, then
runs once more with nothing new. Rows are ordered so that late-recorded rows arrive in
later files.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelens.functions.types import columns_of
from tablelens.operators import classify as C
from tablelens.operators import frequency as Fq
from tablelens.operators import missing as M
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.operators import temporal as Tm
from tablelens.streaming import running as R

from .sql_compare import rows_of

PHASES = 2
FILES_PER_PHASE = 3


def _grow(spark, source, folder, order):
    df = spark.read.parquet(source)
    ranked = df.withColumn("_part", F.ntile(PHASES * FILES_PER_PHASE).over(Window.orderBy(*order)))
    chunks = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(PHASES * FILES_PER_PHASE)]

    def add(phase):
        for chunk in chunks[phase * FILES_PER_PHASE:(phase + 1) * FILES_PER_PHASE]:
            chunk.coalesce(1).write.mode("append").parquet(folder)

    return add


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    purchases = os.path.join(root, "purchases.parquet")
    survey = os.path.join(root, "survey_responses.parquet")
    adders = [
        _grow(spark, f"{odd_dir}/purchases.parquet", purchases, ["recorded_at", "purchase_id"]),
        _grow(spark, f"{odd_dir}/survey_responses.parquet", survey, ["answered_at", "response_id"]),
    ]
    for add in adders:
        add(0)
    return {"root": root, "purchases": purchases, "survey": survey, "grow": lambda: [a(1) for a in adders]}


JOBS = {
    "missing": lambda s, p, st: R.running_missing_values(s, p, st, max_files=1),
    "column_counts": lambda s, p, st: R.running_column_counts(s, p, st, max_files=2),
    "moments": lambda s, p, st: R.running_numeric_moments(s, p, st, ["price", "quantity"], max_files=1),
    "value_counts": lambda s, p, st: R.running_value_counts(s, p, st, ["category", "satisfaction", "payment"], max_files=1),
    "top_values": lambda s, p, st: R.running_top_values(s, p, st, max_files=1),
    "time_span": lambda s, p, st: R.running_time_span(s, p, st, ["purchased_at", "recorded_at"], max_files=1),
    "summary": lambda s, p, st: R.running_numeric_summary(s, p, st, ["price"], max_files=1),
    "daily": lambda s, p, st: R.running_daily_null_counts(
        s, p, st, "purchased_at", ["price", "satisfaction", "customer_id"], max_files=1),
}


def _batch(spark, name, df):
    if name == "missing":
        return M.missing_values(df).join(M.null_counts(df).select("column_name", "row_count"), "column_name").select(
            "column_name", "column_position", "row_count", "null_count", "null_pct")
    if name == "column_counts":
        cols = [c.name for c in columns_of(df) if c.family != "unsupported"]
        return P.column_counts(df, cols).select("column_name", "non_null_count", "distinct_count")
    if name == "moments":
        d = N.mean_and_dispersion(df, ["price", "quantity"])
        s = N.distribution_shape(df, ["price", "quantity"]).select("column_name", "skewness", "kurtosis")
        return d.join(s, "column_name")
    if name == "value_counts":
        return Fq.value_counts(df, ["category", "satisfaction", "payment"])
    if name == "top_values":
        cols = [c.name for c in columns_of(df) if c.storage_type == "string"]
        return Fq.top_values(df, cols).select("column_name", "top_value", "top_count", "top_pct")
    if name == "time_span":
        return Tm.time_spans(df, ["purchased_at", "recorded_at"])
    if name == "summary":
        return N.summary_from_parts(df, columns_of(df, ["price"])).select(
            "column_name", "non_null_count", "mean", "median", "stddev", "min_value", "q1", "q3", "max_value",
            "iqr", "lower_fence", "upper_fence", "outlier_pct", "outlier_count", "skewness", "kurtosis")
    if name == "daily":
        day = F.col("purchased_at").cast("date")
        return M.missing_by_group(df, day, "day", ["price", "satisfaction", "customer_id"]).select(
            "day", "column_name", "row_count", "null_count", "null_pct")
    raise KeyError(name)


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = sorted(a.columns)
    assert rows_of(a.select(*cols).collect()) == rows_of(b.select(*cols).collect())


@pytest.fixture(scope="module")
def results(spark, folders):
    state = {name: os.path.join(folders["root"], "state", name) for name in JOBS}
    first = {name: job(spark, folders["purchases"], state[name]).collect() for name, job in JOBS.items()}
    diag_state = os.path.join(folders["root"], "state", "diagnosis")
    R.running_diagnosis(spark, folders["survey"], diag_state, max_files=1).collect()
    folders["grow"]()
    second = {name: job(spark, folders["purchases"], state[name]) for name, job in JOBS.items()}
    third = {name: JOBS[name](spark, folders["purchases"], state[name]) for name in JOBS}
    diag = R.running_diagnosis(spark, folders["survey"], diag_state, max_files=1)
    return first, second, third, diag


@pytest.mark.parametrize("name", list(JOBS))
def test_running_equals_batch_after_restart(spark, folders, results, name):
    _, second, third, _ = results
    whole = spark.read.parquet(folders["purchases"])
    _same(second[name], _batch(spark, name, whole))
    _same(third[name], second[name])


def test_first_phase_saw_only_early_files(spark, folders, results):
    first, _, _, _ = results
    total_first = {r["column_name"]: r["row_count"] for r in first["missing"]}
    whole = spark.read.parquet(folders["purchases"]).count()
    assert 0 < max(total_first.values()) < whole


def test_running_diagnosis_equals_batch(spark, folders, results):
    *_, diag = results
    whole = spark.read.parquet(folders["survey"])
    _same(diag, C.diagnose(whole).select("column_name", "column_position", "variable_type", "null_pct", "severity"))


def test_outlier_share_uses_final_fences(spark, folders, results):
    state = os.path.join(folders["root"], "state", "summary")
    share = R.running_outlier_share(spark, folders["purchases"], state, ["price"]).first()
    whole = spark.read.parquet(folders["purchases"])
    want = N.outlier_share(whole, ["price"]).first()
    assert (share["non_null_count"], share["outlier_count"], share["outlier_pct"]) == (
        want["non_null_count"], want["outlier_count"], want["outlier_pct"])
