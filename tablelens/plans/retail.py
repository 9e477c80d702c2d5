"""Profiling jobs over a retail chain's exports: purchases, survey answers, products, stores.

Each job takes a Spark session and the folder holding the tables (``<name>.parquet``,
a file or a folder of files) and returns a DataFrame. Jobs that must store a result
write it under the session's shared checkpoint folder and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.operators import approx as A
from tablelens.operators import classify as C
from tablelens.operators import distribution as D
from tablelens.operators import frequency as Fq
from tablelens.operators import grouped as G
from tablelens.operators import longform as LF
from tablelens.operators import missing as M
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.operators import temporal as Tm
from tablelens.operators.correlation import numeric_correlations as correlations
from tablelens.operators.drift import profile_drift as drift
from tablelens.operators.grouped_profile import profile_by_group as grouped_profile
from tablelens.operators.joined import missing_after_left_join
from tablelens.operators.links import table_links as links
from tablelens.operators.quantiles import approx_quantiles
from tablelens.operators.variants import label_variants as variants
from tablelens.sources.tables import ProfileStore, has_table, job_folder, read_table, read_tables, table_path, write_table

RETAIL_TABLES = ["purchases", "survey_responses", "products", "stores"]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _per_table(spark: SparkSession, data_dir: str, tables: list[str], op) -> DataFrame:
    out = None
    for t in tables:
        part = op(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Counts, types and classification


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, present and missing values, missing share and exact distinct values per purchases column."""
    return P.column_counts(_purchases(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage type and type family of every column of the four tables, from their schemas."""
    return _per_table(spark, data_dir, RETAIL_TABLES, C.column_types).select(
        "table_name", "column_name", "column_position", "storage_type", "type_family"
    )


def variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred variable type of every column of the four tables."""
    return _per_table(spark, data_dir, RETAIL_TABLES, C.variable_types).select(
        "table_name", "column_name", "variable_type"
    )


def numeric_discreteness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each numeric column of purchases and products holds only whole numbers."""
    return _per_table(spark, data_dir, ["purchases", "products"], C.numeric_discreteness)


def ordinal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal or nominal for every text and binary column of the four tables."""
    return _per_table(spark, data_dir, RETAIL_TABLES, C.ordinal_detection)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values per column of the wide survey table."""
    return Fq.distinct_counts(_survey(spark, data_dir)).select("column_name", "distinct_count")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different values of purchases' category, satisfaction, priority, payment and source system."""
    cols = ["category", "satisfaction", "priority", "payment", "source_system"]
    return Fq.distinct_values(_purchases(spark, data_dir), cols)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of purchases' category, satisfaction, priority and payment."""
    return Fq.value_counts(_purchases(spark, data_dir), ["category", "satisfaction", "priority", "payment"])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each text and time column of purchases."""
    return Fq.top_values(_purchases(spark, data_dir)).select("column_name", "top_value", "top_count", "top_pct")


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and distinct counts, ordinal test and top value of each survey text column."""
    df = _survey(spark, data_dir)
    cols = [c.name for c in ty.columns_of(df) if ty.is_string(c.dtype)]
    tops = Fq.top_values(df, cols)
    types = C.variable_types(df, cols).select("column_name", "variable_type")
    return tops.join(types, "column_name").select(
        "column_name", "non_null_count", "distinct_count", "variable_type", "top_value", "top_count", "top_pct"
    )


# Numeric statistics


def numeric_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All modes of purchases' price, quantity, discount and store id."""
    cols = ["price", "quantity", "discount", "store_id"]
    return N.numeric_modes(_purchases(spark, data_dir), cols).select("column_name", "mode_count", "mode_frequency", "modes")


def modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode count and modality band of every numeric survey column."""
    return N.numeric_modes(_survey(spark, data_dir)).select("column_name", "mode_count", "modality")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen statistics for purchases' price, quantity and discount."""
    return N.numeric_summary(_purchases(spark, data_dir), ["price", "quantity", "discount"])


def survey_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen statistics for every numeric column of the survey table."""
    return N.numeric_summary(_survey(spark, data_dir))


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and IQR of products' list price, weight and barcode."""
    return N.quartiles(read_table(spark, data_dir, "products"), ["list_price", "weight_g", "barcode"])


def numeric_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and range of purchases' price, quantity, customer and purchase ids."""
    return N.numeric_extremes(_purchases(spark, data_dir), ["price", "quantity", "customer_id", "purchase_id"])


def mean_and_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance and deviation of survey age, income and recommendation score."""
    return N.mean_and_dispersion(_survey(spark, data_dir), ["age", "income", "recommend_score"])


def tukey_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences of purchases' price and quantity from exact quartiles."""
    return N.tukey_fences(_purchases(spark, data_dir), ["price", "quantity"])


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey outlier count and share of purchase price and quantity and survey income."""
    a = N.outlier_share(_purchases(spark, data_dir), ["price", "quantity"]).select(F.lit("purchases").alias("table_name"), "*")
    b = N.outlier_share(_survey(spark, data_dir), ["income"]).select(F.lit("survey_responses").alias("table_name"), "*")
    return a.unionByName(b)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and kurtosis with labels for every numeric survey column."""
    return N.distribution_shape(_survey(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose price lies outside its Tukey fences, exported as Parquet for review."""
    keep = ["purchase_id", "store_id", "recorded_at", "price"]
    rows = N.outliers(_purchases(spark, data_dir), "price", keep)
    path = job_folder(spark, "outlier_rows", table_path(data_dir, "purchases")) + "/rows"
    return write_table(rows, path)


def price_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics within each category value as recorded, NULL as its own group."""
    return G.grouped_numeric_summary(_purchases(spark, data_dir), ["category"], "price")


def price_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles, mean and outlier share per store, hot store included."""
    return G.grouped_numeric_summary(_purchases(spark, data_dir), ["store_id"], "price").select(
        "store_id", "row_count", "non_null_count", "mean", "q1", "median", "q3", "outlier_pct"
    )


# Missing values


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases columns ranked by missing share, stored as a table."""
    ranked = M.missing_values(_purchases(spark, data_dir))
    path = job_folder(spark, "missing_values", table_path(data_dir, "purchases")) + "/ranked"
    return write_table(ranked, path)


def missing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide completeness of purchases."""
    return M.missing_overview(_purchases(spark, data_dir))


def column_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable type, missing share and severity of every purchases column."""
    return C.diagnose(_purchases(spark, data_dir)).select(
        "column_name", "column_position", "variable_type", "null_pct", "severity"
    )


def survey_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable type, missing share and severity of every survey column, however wide."""
    return C.diagnose(_survey(spark, data_dir)).select(
        "column_name", "column_position", "variable_type", "null_pct", "severity"
    )


def missing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every purchases column within each month of sale."""
    df = _purchases(spark, data_dir)
    cols = [c for c in df.columns if c != "purchased_at"]
    month = F.date_format(F.col("purchased_at").cast("timestamp_ntz"), "yyyy-MM")
    return M.missing_by_group(df, month, "month", cols).select(
        "month", "column_name", "row_count", "null_count", "null_pct", "severity"
    )


def enriched_purchase_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing store and product attributes after attaching both to every purchase."""
    purchases = _purchases(spark, data_dir)
    parts = []
    for dim, key in (("stores", "store_id"), ("products", "product_id")):
        right = read_table(spark, data_dir, dim)
        counts = missing_after_left_join(purchases.select(key), right, key, left_columns=[])
        parts.append(
            counts.select(
                F.lit(dim).alias("source_table"),
                "column_name",
                "null_count",
                F.when(F.col("joined_rows") == 0, F.lit(0.0))
                .otherwise(X.pct(F.col("null_count"), F.col("joined_rows")))
                .alias("null_pct"),
                "column_position",
            )
        )
    return parts[0].unionByName(parts[1]).drop("column_position")


# Profiles


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of purchases profiled in one table."""
    return P.profile(_purchases(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of purchases' price column; Catalyst prunes the scan to that column."""
    return P.profile(_purchases(spark, data_dir), ["price"])


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric branch of the profile for every numeric purchases column."""
    df = _purchases(spark, data_dir)
    cols = [c.name for c in ty.numeric_columns(df)]
    return P.profile(df, cols).select(
        "column_name", "non_null_count", "distinct_count", "variable_type", *P.NUMERIC_FIELDS
    )


def temporal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, extremes, span and most frequent time of purchases' time columns."""
    return Tm.temporal_summary(_purchases(spark, data_dir))


def temporal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and span of survey answers, product launches and store openings."""
    parts = []
    for table, column in (("survey_responses", "answered_at"), ("products", "launched_at"), ("stores", "opened_on")):
        spans = Tm.time_spans(read_table(spark, data_dir, table), [column])
        parts.append(spans.select(F.lit(table).alias("table_name"), "column_name", "min_time", "max_time", "span_micros"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _catalog_rows(df: DataFrame) -> DataFrame:
    counts = P.column_counts(df)
    return counts.select(
        "column_name",
        F.col("column_position").cast("int").alias("column_position"),
        "row_count",
        "null_count",
        "null_pct",
        "distinct_count",
        L.severity(F.col("null_pct")).alias("severity"),
    )


def profile_store_path(spark: SparkSession, data_dir: str, job: str) -> str:
    return job_folder(spark, job, data_dir.rstrip("/")) + "/profile"


def refresh_catalog(spark: SparkSession, data_dir: str, tables: list[str], store_path: str) -> DataFrame:
    """Refresh the stored diagnosis of ``tables``: each table's rows are replaced whole,
    rows of other tables and of those no longer in ``data_dir`` stay as they were, and a rerun after a stop rewrites the same
    partitions without duplicates."""
    store = ProfileStore(spark, store_path)
    for t in tables:
        if not has_table(spark, data_dir, t):
            continue
        rows = _catalog_rows(read_table(spark, data_dir, t)).withColumn("table_name", F.lit(t))
        store.upsert(rows)
    return store.read().select(
        "table_name", "column_name", "column_position", "row_count", "null_count", "null_pct", "distinct_count", "severity"
    )


def catalog_diagnosis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-column diagnosis of the four tables after refreshing each one."""
    return refresh_catalog(spark, data_dir, RETAIL_TABLES, profile_store_path(spark, data_dir, "catalog_diagnosis"))


def profile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of every column of the four tables, written as one stored table."""
    store = ProfileStore(spark, profile_store_path(spark, data_dir, "profile_all_tables"))
    for t in RETAIL_TABLES:
        store.upsert(P.profile(read_table(spark, data_dir, t)).withColumn("table_name", F.lit(t)))
    out = store.read()
    return out.select("table_name", *[c for c in out.columns if c != "table_name"])


# Estimates for very large tables


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates with exact present counts for purchases' scalar columns."""
    return A.approx_distinct_counts(_purchases(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of purchase price and quantity and survey income."""
    parts = []
    for table, cols in (("purchases", ["price", "quantity"]), ("survey_responses", ["income"])):
        df = read_table(spark, data_dir, table)
        infos = ty.numeric_columns(df, cols, strict=True)
        q = approx_quantiles(LF.numeric_long(df, infos), ["column_name"], "x")
        base = LF.column_frame(spark, infos).join(q, "column_name", "left")
        parts.append(
            base.select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.coalesce("n", F.lit(0).cast("bigint")).alias("non_null_count"),
                "q1",
                "median",
                "q3",
            )
        )
    return parts[0].unionByName(parts[1])


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent values of five purchases columns with bounded-error count estimates."""
    cols = ["category", "satisfaction", "payment", "store_id", "customer_id"]
    return A.approx_top_values(_purchases(spark, data_dir), cols)


def approx_price_quartiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles per store, the same however the rows are dealt over tasks."""
    return G.grouped_quartiles(_purchases(spark, data_dir), ["store_id"], "price")


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of purchase price and quantity with sketch quartiles."""
    return A.approx_numeric_summary(_purchases(spark, data_dir), ["price", "quantity"])


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of purchases with estimated distinct counts, quartiles and top values."""
    return A.approx_profile(_purchases(spark, data_dir))


# Distributions


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width and quantile histograms of every numeric purchases column, 16 bins each."""
    return D.numeric_histogram(_purchases(spark, data_dir))


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics, in characters and words, of every text column of purchases and survey answers."""
    return _per_table(spark, data_dir, ["purchases", "survey_responses"], D.text_lengths)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which purchases columns go missing together, and in how many rows."""
    return D.missing_patterns(_purchases(spark, data_dir))


# Comparisons between columns, tables, groups and periods


def profile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of every purchases column within each store."""
    return grouped_profile(_purchases(spark, data_dir), "store_id")


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each purchases column changed with the start of 2025."""
    df = _purchases(spark, data_dir)
    later = F.col("purchased_at") >= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    return drift(df, later, [c for c in df.columns if c != "purchased_at"])


def table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that link the four tables, with the rows that point to nothing."""
    return links(read_tables(spark, data_dir, RETAIL_TABLES))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of numeric survey columns."""
    return correlations(_survey(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one value in the text columns of purchases and survey answers."""
    return _per_table(spark, data_dir, ["purchases", "survey_responses"], variants)
