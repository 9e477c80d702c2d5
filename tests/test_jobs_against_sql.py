"""Every job with reference SQL gives the same rows as DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from tablelens.plans import expected_sql as Q
from tablelens.plans import retail, shared, streams

from .sql_compare import assert_same, duck

CASES = [
    (shared.events_value_summary, Q.EVENTS_VALUE_SUMMARY_SQL),
    (shared.lineitem_numeric_summary, Q.LINEITEM_NUMERIC_SUMMARY_SQL),
    (retail.numeric_summary, Q.PURCHASE_NUMERIC_SUMMARY_SQL),
    (retail.survey_numeric_summary, Q.SURVEY_NUMERIC_SUMMARY_SQL),
    (retail.quartiles, Q.PRODUCT_QUARTILES_SQL),
    (retail.tukey_fences, Q.PURCHASE_TUKEY_FENCES_SQL),
    (retail.outlier_share, Q.OUTLIER_SHARE_SQL),
    (retail.mean_and_dispersion, Q.SURVEY_MEAN_AND_DISPERSION_SQL),
    (retail.numeric_extremes, Q.PURCHASE_EXTREMES_SQL),
    (retail.distribution_shape, Q.SURVEY_DISTRIBUTION_SHAPE_SQL),
    (shared.customer_distribution_shape, Q.CUSTOMER_DISTRIBUTION_SHAPE_SQL),
    (retail.missing_values, Q.PURCHASE_MISSING_VALUES_SQL),
    (retail.missing_overview, Q.PURCHASE_MISSING_OVERVIEW_SQL),
    (retail.column_diagnosis, Q.PURCHASE_COLUMN_DIAGNOSIS_SQL),
    (retail.survey_diagnosis, Q.SURVEY_COLUMN_DIAGNOSIS_SQL),
    (shared.part_variable_types, Q.PART_VARIABLE_TYPES_SQL),
    (retail.value_counts, Q.PURCHASE_VALUE_COUNTS_SQL),
    (shared.orders_value_counts, Q.ORDERS_VALUE_COUNTS_SQL),
    (retail.distinct_values, Q.PURCHASE_DISTINCT_VALUES_SQL),
    (retail.price_summary_by_store, Q.PRICE_SUMMARY_BY_STORE_SQL),
    (retail.price_summary_by_category, Q.PRICE_SUMMARY_BY_CATEGORY_SQL),
    (shared.events_outliers, Q.EVENTS_OUTLIERS_SQL),
    (retail.column_counts, Q.PURCHASE_COLUMN_COUNTS_SQL),
    (retail.distinct_counts, Q.SURVEY_DISTINCT_COUNTS_SQL),
    (shared.embeddings_column_counts, Q.EMBEDDINGS_COLUMN_COUNTS_SQL),
    (retail.variable_types, Q.RETAIL_VARIABLE_TYPES_SQL),
    (retail.numeric_discreteness, Q.NUMERIC_DISCRETENESS_SQL),
    (retail.ordinal_detection, Q.ORDINAL_DETECTION_SQL),
    (retail.catalog_diagnosis_refresh, Q.CATALOG_DIAGNOSIS_SQL),
    (retail.top_values, Q.PURCHASE_TOP_VALUES_SQL),
    (shared.documents_top_values, Q.DOCUMENTS_TOP_VALUES_SQL),
    (retail.categorical_summary, Q.SURVEY_CATEGORICAL_SUMMARY_SQL),
    (retail.temporal_summary, Q.PURCHASE_TEMPORAL_SUMMARY_SQL),
    (retail.temporal_spans, Q.TEMPORAL_SPANS_SQL),
    (shared.orders_events_time_spans, Q.ORDERS_EVENTS_TIME_SPANS_SQL),
    (retail.numeric_modes, Q.PURCHASE_NUMERIC_MODES_SQL),
    (shared.lineitem_numeric_modes, Q.LINEITEM_NUMERIC_MODES_SQL),
    (retail.modality, Q.SURVEY_MODALITY_SQL),
    (retail.missing_by_month, Q.PURCHASE_MISSING_BY_MONTH_SQL),
    (retail.enriched_purchase_missing, Q.ENRICHED_PURCHASE_MISSING_SQL),
    (shared.documents_labels_missing, Q.DOCUMENTS_LABELS_MISSING_SQL),
    (retail.outlier_rows, Q.PURCHASE_OUTLIER_ROWS_SQL),
    (streams.stream_missing_values, Q.STREAM_MISSING_VALUES_SQL),
    (streams.stream_column_counts, Q.STREAM_COLUMN_COUNTS_SQL),
    (streams.stream_numeric_moments, Q.STREAM_NUMERIC_MOMENTS_SQL),
    (streams.stream_value_counts, Q.STREAM_VALUE_COUNTS_SQL),
    (streams.stream_top_values, Q.STREAM_TOP_VALUES_SQL),
    (streams.stream_time_span, Q.STREAM_TIME_SPAN_SQL),
    (streams.stream_numeric_summary, Q.STREAM_PRICE_SUMMARY_SQL),
    (streams.stream_survey_diagnosis, Q.STREAM_SURVEY_DIAGNOSIS_SQL),
    (streams.stream_outlier_share, Q.STREAM_OUTLIER_SHARE_SQL),
    (streams.stream_daily_null_counts, Q.STREAM_DAILY_NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, test_data_dir, folder, job, sql):
    data_dir = f"{test_data_dir}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
