"""Edge cases of the column statistics on small tables built here."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators import classify as C
from tablelens.operators import frequency as Fq
from tablelens.operators import missing as M
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.operators import temporal as Tm
from tablelens.plans import retail


def one_column(spark, values, dtype=T.DoubleType(), name="x"):
    schema = T.StructType([T.StructField(name, dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)


def summary(spark, values, dtype=T.DoubleType()):
    return N.numeric_summary(one_column(spark, values, dtype)).first().asDict()


def test_outlier_case(spark):
    s = summary(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    assert (s["q1"], s["median"], s["q3"]) == (2.0, 3.0, 4.0)
    assert (s["lower_fence"], s["upper_fence"]) == (-1.0, 7.0)
    assert s["outlier_pct"] == 20.0
    assert s["mean"] == 22.0
    assert s["skewness"] == 2.2324 and s["kurtosis"] == 4.9869
    m = N.numeric_modes(one_column(spark, [1.0, 2.0, 3.0, 4.0, 100.0])).first()
    assert m["mode_count"] == 5 and m["modality"] == "trimodal" and m["modes"] == [1.0, 2.0, 3.0, 4.0, 100.0]
    d = N.mean_and_dispersion(one_column(spark, [1.0, 2.0, 3.0, 4.0, 100.0])).first()
    assert d["variance"] == 1902.5


def test_value_on_fence_is_not_outlier(spark):
    s = summary(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert s["upper_fence"] == 7.0 and s["outlier_pct"] == 0.0


def test_zero_iqr(spark):
    s = summary(spark, [5.0, 5.0, 5.0, 5.0, 9.0])
    assert s["lower_fence"] == 5.0 and s["upper_fence"] == 5.0 and s["outlier_pct"] == 20.0


def test_interpolation_and_discrete(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 4.0])
    q = N.quartiles(df).first()
    assert (q["q1"], q["median"], q["q3"]) == (1.75, 2.5, 3.25)
    assert C.variable_types(df).first()["variable_type"] == "numeric_discrete"


def test_symmetric(spark):
    s = summary(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    assert s["skewness"] == 0.0 and s["kurtosis"] == -1.2
    assert N.distribution_shape(one_column(spark, [1.0, 2.0, 3.0, 4.0, 5.0])).first()["kurtosis_class"] == "platykurtic"


def test_constant_column(spark):
    df = one_column(spark, [7.0, 7.0, 7.0, 7.0])
    s = N.numeric_summary(df).first()
    assert s["skewness"] is None and s["kurtosis"] is None
    assert N.mean_and_dispersion(df).first()["variance"] == 0.0
    shape = N.distribution_shape(df).first()
    assert (shape["skew_class"], shape["kurtosis_class"]) == ("symmetric", "mesokurtic")


def test_one_value(spark):
    s = summary(spark, [5.0])
    assert (s["q1"], s["median"], s["q3"]) == (5.0, 5.0, 5.0)
    assert s["stddev"] is None and s["skewness"] is None and s["kurtosis"] is None


def test_two_and_three_values_uncorrected(spark):
    s2 = summary(spark, [1.0, 3.0])
    assert s2["skewness"] == 0.0 and s2["kurtosis"] == -2.0
    s3 = summary(spark, [1.0, 2.0, 10.0])
    assert s3["skewness"] == 1.6523 and s3["kurtosis"] == -1.5


def test_nan_is_missing(spark):
    df = one_column(spark, [1.5, float("nan"), None, 2.5])
    m = M.missing_values(df).first()
    assert m["null_count"] == 2 and m["null_pct"] == 50.0
    assert Fq.distinct_counts(df).first()["distinct_count"] == 2
    assert N.numeric_summary(df).first()["mean"] == 2.0
    assert C.variable_types(df).first()["variable_type"] == "numeric_continuous"


def test_infinity_is_present_and_continuous(spark):
    df = one_column(spark, [1.0, 2.0, 3.0, 4.0, float("inf")])
    assert M.missing_values(df).first()["null_count"] == 0
    assert C.variable_types(df).first()["variable_type"] == "numeric_continuous"
    s = N.numeric_summary(df).first()
    assert s["skewness"] is None and s["kurtosis"] is None
    assert s["max_value"] == math.inf


def test_signed_zero(spark):
    df = one_column(spark, [-0.0, 0.0])
    assert Fq.distinct_counts(df).first()["distinct_count"] == 1
    e = N.numeric_extremes(df).first()
    assert e["min_value"] == 0.0 and math.copysign(1.0, e["min_value"]) == 1.0


def test_large_integer_keys_stay_apart(spark):
    df = one_column(spark, [2**53, 2**53 + 1], T.LongType())
    assert Fq.distinct_counts(df).first()["distinct_count"] == 2
    assert N.numeric_modes(df).first()["mode_count"] == 2


def test_wide_integer_range_does_not_overflow(spark):
    e = N.numeric_extremes(one_column(spark, [2**63 - 1, -5], T.LongType())).first()
    assert e["value_range"] == pytest.approx(float(2**63 - 1) + 5.0)


@pytest.mark.parametrize("k,band", [(1, "unimodal"), (2, "bimodal"), (3, "bimodal"), (4, "trimodal"), (5, "trimodal"), (6, "multimodal")])
def test_mode_bands(spark, k, band):
    m = N.numeric_modes(one_column(spark, list(range(1, k + 1)), T.IntegerType())).first()
    assert m["modality"] == band and m["mode_count"] == k
    assert m["modes"] == ([] if k > 5 else [float(v) for v in range(1, k + 1)])


def test_tie_goes_to_smallest(spark):
    df = one_column(spark, ["b", "a", "b", "a", None], T.StringType())
    t = Fq.top_values(df).first()
    assert (t["top_value"], t["top_count"], t["top_pct"]) == ("a", 2, 50.0)


def test_substring_makes_ordinal(spark):
    df = one_column(spark, ["red", "YELLOW"], T.StringType())
    assert C.variable_types(df).first()["variable_type"] == "categorical_ordinal"


def test_accent_blocks_keyword(spark):
    df = one_column(spark, ["bájo", "  BÁJO "], T.StringType())
    assert C.variable_types(df).first()["variable_type"] == "categorical_nominal"


def test_empty_string_is_present(spark):
    df = one_column(spark, ["", None], T.StringType())
    assert M.missing_values(df).first()["null_count"] == 1
    assert Fq.distinct_counts(df).first()["distinct_count"] == 1


@pytest.mark.parametrize("nulls,band", [(0, "ok"), (4, "low"), (5, "medium"), (29, "medium"), (30, "high")])
def test_severity_bands(spark, nulls, band):
    df = one_column(spark, [None] * nulls + [1.0] * (100 - nulls))
    assert M.severity_table(df).first()["severity"] == band


def test_rounded_severity(spark):
    one = spark.range(100000).select(F.when(F.col("id") == 0, None).otherwise(F.col("id")).alias("x"))
    assert C.diagnose(one).first()["severity"] == "ok"
    many = spark.range(100000).select(F.when(F.col("id") < 4996, None).otherwise(F.col("id")).alias("x"))
    d = C.diagnose(many).first()
    assert d["null_pct"] == 5.0 and d["severity"] == "medium"


def test_all_null_columns(spark):
    schema = T.StructType(
        [T.StructField("d", T.DoubleType()), T.StructField("s", T.StringType()), T.StructField("t", T.TimestampNTZType())]
    )
    df = spark.createDataFrame([(None, None, None)] * 3, schema)
    types = {r["column_name"]: r["variable_type"] for r in C.variable_types(df).collect()}
    assert types == {"d": "numeric_empty", "s": "categorical_nominal", "t": "temporal"}
    s = N.numeric_summary(df, ["d"]).first()
    assert s["non_null_count"] == 0 and s["mean"] is None and s["q1"] is None and s["outlier_pct"] is None
    t = Fq.top_values(df, ["s"]).first()
    assert (t["top_value"], t["top_count"], t["top_pct"]) == (None, 0, 0.0)
    span = Tm.time_spans(df, ["t"]).first()
    assert span["min_time"] is None and span["span_micros"] is None


def test_no_rows_keeps_one_row_per_column(spark):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([], schema)
    rows = M.missing_values(df).collect()
    assert [r["null_pct"] for r in rows] == [0.0, 0.0]
    prof = P.profile(df).collect()
    assert len(prof) == 2 and all(r["severity"] == "ok" for r in prof)
    assert M.missing_overview(df).first()["null_pct"] == 0.0


def test_spark_only_types(spark):
    schema = T.StructType(
        [
            T.StructField("flag", T.BooleanType()),
            T.StructField("amount", T.DecimalType(5, 2)),
            T.StructField("day", T.DateType()),
            T.StructField("raw", T.BinaryType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        ]
    )
    import datetime
    from decimal import Decimal

    rows = [
        (True, Decimal("1.50"), datetime.date(2024, 1, 2), bytes([0xAB, 0x10]), [], {}),
        (False, Decimal("2.00"), None, bytes([0x10]), None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    types = {r["column_name"]: r["variable_type"] for r in C.variable_types(df).collect()}
    assert types == {
        "flag": "numeric_discrete",
        "amount": "numeric_continuous",
        "day": "temporal",
        "raw": "categorical_nominal",
        "items": "unsupported",
        "attrs": "unsupported",
    }
    counts = {r["column_name"]: r["distinct_count"] for r in Fq.distinct_counts(df).collect()}
    assert counts["items"] is None and counts["attrs"] is None and counts["raw"] == 2
    miss = {r["column_name"]: r["null_count"] for r in M.missing_values(df).collect()}
    assert miss["items"] == 1 and miss["attrs"] == 1


def test_binary_read_as_lower_hex(spark):
    # "0a1b" contains "a1b"; a hex text "...a1..." never forms a keyword here except via "bad" letters.
    df = one_column(spark, [bytes.fromhex("0ba10f")], T.BinaryType())
    assert C.variable_types(df).first()["variable_type"] == "categorical_nominal"
    hit = one_column(spark, [bytes.fromhex("0a1b")], T.BinaryType())
    assert Fq.top_values(hit).first()["top_value"] == "0a1b"


def test_awkward_names(spark):
    schema = T.StructType(
        [T.StructField("a.b", T.DoubleType()), T.StructField("%", T.StringType()), T.StructField("value", T.LongType()),
         T.StructField("count", T.DoubleType())]
    )
    df = spark.createDataFrame([(1.0, "x", 3, 2.0), (None, None, 4, 3.0)], schema)
    names = [r["column_name"] for r in P.profile(df).collect()]
    assert names == ["a.b", "%", "value", "count"]
    assert [r["column_name"] for r in N.numeric_summary(df).collect()] == ["a.b", "value", "count"]


def test_rejects_bad_input(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "a")
    with pytest.raises(ValueError):
        M.missing_values(df)
    with pytest.raises(ValueError):
        N.numeric_summary(spark.createDataFrame([("x",)], "s string"), ["s"])
    with pytest.raises(ValueError):
        N.numeric_summary(spark.createDataFrame([(1.0,)], "d double"), ["missing"])
    with pytest.raises(TypeError):
        M.missing_values([1, 2, 3])


def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.575,), (0.125,), (-0.0001,)], "v double")
    from tablelens.functions.expressions import round_half_even

    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.57, 0.12, 0.0]
    assert math.copysign(1.0, got[2]) == 1.0


def test_unpivot_values_keeps_every_row_and_name(spark):
    from tablelens.operators import longform as LF

    schema = "a double, b double, c string"
    rows = [(1.0, None, "x"), (None, float("nan"), None), (1.0, 2.0, "x")]
    df = spark.createDataFrame(rows, schema)
    long = LF.unpivot_values(df, {"a": F.col("a"), "b": F.col("b")}, T.DoubleType())
    got = sorted(((r["column_name"], r["v"]) for r in long.collect()), key=repr)
    want = sorted([("a", 1.0), ("a", None), ("a", 1.0), ("b", None), ("b", float("nan")), ("b", 2.0)], key=repr)
    assert len(got) == len(rows) * 2
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, g), (_, w) in zip(got, want):
        assert (g is None and w is None) or (math.isnan(g) and math.isnan(w)) or g == w
    empty = LF.unpivot_values(df, {}, T.StringType())
    assert empty.columns == ["column_name", "v"] and empty.count() == 0


def test_constant_column_whose_mean_is_inexact(spark):
    s = summary(spark, [0.1, 0.1, 0.1])
    assert s["stddev"] == 0.0 and s["skewness"] is None and s["kurtosis"] is None


def test_infinite_quartiles_have_no_outliers(spark):
    infinity = float("inf")
    for values in ([infinity], [1.0] + [infinity] * 9):
        df = one_column(spark, values)
        assert N.outlier_share(df).first()["outlier_count"] == 0
        assert N.outliers(df, "x").count() == 0
        assert N.numeric_summary(df).first()["outlier_pct"] == 0.0


def test_wide_decimal_keeps_its_fraction(spark):
    df = one_column(spark, [Decimal("12345678901234567.25")], T.DecimalType(20, 2))
    assert C.diagnose(df).first()["variable_type"] == "numeric_continuous"


def test_catalog_keeps_rows_of_a_dropped_table(spark, scratch_dir):
    for folder, tables in (("all", ["a", "b"]), ("fewer", ["a"])):
        for name in tables:
            spark.range(3 if folder == "all" else 5).write.parquet(f"{scratch_dir}/{folder}/{name}.parquet")
    retail.refresh_catalog(spark, f"{scratch_dir}/all", ["a", "b"], f"{scratch_dir}/store")
    rows = retail.refresh_catalog(spark, f"{scratch_dir}/fewer", ["a", "b"], f"{scratch_dir}/store").collect()
    assert {r["table_name"]: r["row_count"] for r in rows} == {"a": 5, "b": 3}
