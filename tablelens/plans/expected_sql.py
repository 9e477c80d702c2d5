"""DuckDB SQL stating what the jobs return, over the same tables registered as views.

Tests compare each job with its statement. Rounding follows the library's rule:
``round_even(v * 10^d, 0) / 10^d + 0.0``; NaN results read as NULL. DuckDB's
``skewness`` and ``kurtosis`` are already bias-corrected, return NULL below three and
four values, and raise on infinite input, so the statements fall back to the
population values at small n and give NULL when a column holds an infinity.
"""

from __future__ import annotations

# Numeric columns of each table and how to turn them into doubles.
_NUM = "num"
_BOOL = "bool"

EVENTS_NUMERIC = [("value", _NUM)]
LINEITEM_NUMERIC = [
    ("l_orderkey", _NUM), ("l_partkey", _NUM), ("l_suppkey", _NUM), ("l_linenumber", _NUM),
    ("l_quantity", _NUM), ("l_extendedprice", _NUM), ("l_discount", _NUM), ("l_tax", _NUM),
]
SURVEY_NUMERIC = (
    [("response_id", _NUM), ("purchase_id", _NUM), ("customer_id", _NUM), ("store_id", _NUM),
     ("recommend_score", _NUM), ("age", _NUM), ("income", _NUM)]
    + [(f"q{i:02d}", _NUM) for i in range(1, 25)]
    + [("consent", _BOOL)]
)
CUSTOMER_NUMERIC = [("c_custkey", _NUM), ("c_nationkey", _NUM), ("c_acctbal", _NUM)]

KEYWORDS = (
    "malo", "regular", "bueno", "excelente", "bajo", "medio", "alto", "primero", "segundo",
    "tercero", "small", "medium", "large", "low", "high",
)


def _r(expr: str, places: int = 4) -> str:
    scale = 10 ** places
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE round_even(({expr}) * {scale}, 0) / {scale} + 0.0 END)"


def _pct(part: str, whole: str, empty: str = "0.0") -> str:
    return f"(CASE WHEN ({whole}) = 0 THEN {empty} ELSE {_r(f'100.0 * ({part}) / ({whole})', 2)} END)"


def _double(col: str, kind: str) -> str:
    if kind == _BOOL:
        return f"CAST(CAST({col} AS INTEGER) AS DOUBLE)"
    return f"CAST({col} AS DOUBLE)"


def _values(table: str, col: str, kind: str, extra: str = "") -> str:
    return (
        f"(SELECT {_double(col, kind)} + 0.0 AS x{extra} FROM {table}) "
        f"WHERE x IS NOT NULL AND NOT isnan(x)"
    )


def _stats(table: str, col: str, kind: str) -> str:
    fin = "CASE WHEN NOT isinf(x) THEN x END"
    return f"""SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, var_samp(x) AS var,
  min(x) AS mn, max(x) AS mx,
  quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3,
  count_if(isinf(x)) AS ninf, skewness({fin}) AS sk, kurtosis({fin}) AS ku,
  kurtosis_pop({fin}) AS kp, var_pop({fin}) AS vp
FROM {_values(table, col, kind)}"""


def _skew(s: str) -> str:
    return (
        f"(CASE WHEN {s}.ninf > 0 OR {s}.vp IS NULL OR {s}.vp = 0 THEN NULL "
        f"WHEN {s}.n > 2 THEN {s}.sk WHEN {s}.n = 2 THEN 0.0 END)"
    )


def _kurt(s: str) -> str:
    return (
        f"(CASE WHEN {s}.ninf > 0 OR {s}.vp IS NULL OR {s}.vp = 0 THEN NULL "
        f"WHEN {s}.n > 3 THEN {s}.ku ELSE {s}.kp END)"
    )


def _column_block(table: str, col: str, kind: str, select: str) -> str:
    """One column's statistics ``s`` and outlier count ``o``, then ``select`` over them."""
    vals = _values(table, col, kind)
    return f"""SELECT {select}
FROM ({_stats(table, col, kind)}) s,
     (SELECT count(*) AS oc FROM (SELECT x FROM {vals}) v,
        ({_stats(table, col, kind)}) f
      WHERE v.x < f.q1 - 1.5 * (f.q3 - f.q1) OR v.x > f.q3 + 1.5 * (f.q3 - f.q1)) o"""


def _union(blocks: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({b})" for b in blocks)


def numeric_summary_sql(table: str, cols: list[tuple[str, str]]) -> str:
    blocks = []
    for col, kind in cols:
        select = f"""'{col}' AS column_name, s.n AS non_null_count, {_r('s.mean')} AS mean, {_r('s.med')} AS median,
  {_r('s.sd')} AS stddev, {_r('s.mn')} AS min_value, {_r('s.q1')} AS q1, {_r('s.q3')} AS q3,
  {_r('s.mx')} AS max_value, {_r('s.q3 - s.q1')} AS iqr,
  {_r('s.q1 - 1.5 * (s.q3 - s.q1)')} AS lower_fence, {_r('s.q3 + 1.5 * (s.q3 - s.q1)')} AS upper_fence,
  {_pct('o.oc', 's.n', 'NULL')} AS outlier_pct, {_r(_skew('s'))} AS skewness, {_r(_kurt('s'))} AS kurtosis"""
        blocks.append(_column_block(table, col, kind, select))
    return _union(blocks)


def _quartile_sql(table: str, cols: list[tuple[str, str]], fields: list[str]) -> str:
    exprs = {
        "q1": _r("s.q1"), "median": _r("s.med"), "q3": _r("s.q3"), "iqr": _r("s.q3 - s.q1"),
        "lower_fence": _r("s.q1 - 1.5 * (s.q3 - s.q1)"), "upper_fence": _r("s.q3 + 1.5 * (s.q3 - s.q1)"),
    }
    blocks = []
    for col, kind in cols:
        select = ", ".join([f"'{col}' AS column_name"] + [f"{exprs[f]} AS {f}" for f in fields])
        blocks.append(f"SELECT {select} FROM ({_stats(table, col, kind)}) s")
    return _union(blocks)


def _shape_sql(table: str, cols: list[tuple[str, str]]) -> str:
    blocks = []
    for col, kind in cols:
        sk, ku = _skew("s"), _kurt("s")
        select = f"""'{col}' AS column_name, {_r(sk)} AS skewness,
  CASE WHEN {sk} > 0.5 THEN 'right_skewed' WHEN {sk} < -0.5 THEN 'left_skewed' ELSE 'symmetric' END AS skew_class,
  {_r(ku)} AS kurtosis,
  CASE WHEN {ku} > 0 THEN 'leptokurtic' WHEN {ku} < 0 THEN 'platykurtic' ELSE 'mesokurtic' END AS kurtosis_class"""
        blocks.append(f"SELECT {select} FROM ({_stats(table, col, kind)}) s")
    return _union(blocks)


def _outlier_share_sql(parts: list[tuple[str, str, str]]) -> str:
    blocks = []
    for table, col, kind in parts:
        select = f"""'{table}' AS table_name, '{col}' AS column_name, s.n AS non_null_count,
  o.oc AS outlier_count, {_pct('o.oc', 's.n', 'NULL')} AS outlier_pct"""
        blocks.append(_column_block(table, col, kind, select))
    return _union(blocks)


def _dispersion_sql(table: str, cols: list[tuple[str, str]]) -> str:
    blocks = []
    for col, kind in cols:
        blocks.append(
            f"""SELECT '{col}' AS column_name, s.n AS non_null_count, {_r('s.mean')} AS mean,
  {_r('s.var')} AS variance, {_r('s.sd')} AS stddev FROM ({_stats(table, col, kind)}) s"""
        )
    return _union(blocks)


def _extremes_sql(table: str, cols: list[tuple[str, str]]) -> str:
    blocks = []
    for col, kind in cols:
        blocks.append(
            f"""SELECT '{col}' AS column_name, {_r('s.mn')} AS min_value, {_r('s.mx')} AS max_value,
  {_r('s.mx - s.mn')} AS value_range FROM ({_stats(table, col, kind)}) s"""
        )
    return _union(blocks)


# Missing values and variable types. Column kinds: f = float/double, n = other numeric,
# s = string, t = time, u = array/map/struct, b = boolean, d = decimal.

PURCHASES_COLUMNS = [
    ("purchase_id", "n"), ("store_id", "n"), ("customer_id", "n"), ("product_id", "n"), ("category", "s"),
    ("price", "f"), ("quantity", "n"), ("discount", "d"), ("satisfaction", "s"), ("priority", "s"),
    ("payment", "s"), ("is_gift", "b"), ("purchased_at", "t"), ("purchase_date", "t"), ("recorded_at", "t"),
    ("tags", "u"), ("shipping", "u"), ("note", "s"), ("legacy_code", "s"), ("source_system", "s"),
]
SURVEY_COLUMNS = (
    [("response_id", "n"), ("purchase_id", "n"), ("customer_id", "n"), ("store_id", "n"), ("answered_at", "t"),
     ("overall", "s"), ("wait_level", "s"), ("recommend_score", "n"), ("age", "n"), ("income", "f")]
    + [(f"q{i:02d}", "n") for i in range(1, 25)]
    + [("comment", "s"), ("language", "s"), ("device", "s"), ("consent", "b"), ("extra", "u")]
)
PART_COLUMNS = [
    ("p_partkey", "n"), ("p_name", "s"), ("p_brand", "s"), ("p_type", "s"), ("p_size", "n"), ("p_retailprice", "f"),
]


def _missing(col: str, kind: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if kind == "f" else f"({col} IS NULL)"


def _counts_cte(table: str, cols: list[tuple[str, str]]) -> str:
    parts = ["count(*) AS rows_"]
    for i, (col, kind) in enumerate(cols):
        parts.append(f"count_if({_missing(col, kind)}) AS m{i}")
        if kind in ("f", "d"):
            x = f"CAST({col} AS DOUBLE)"
            parts.append(f"count_if(NOT {_missing(col, kind)} AND ({x} <> floor({x}) OR isinf({x}))) AS fr{i}")
        if kind == "s":
            hits = " OR ".join(f"contains(lower({col}), '{k}')" for k in KEYWORDS)
            parts.append(f"count_if({col} IS NOT NULL AND ({hits})) AS kw{i}")
    return f"SELECT {', '.join(parts)} FROM {table}"


def _vtype(i: int, kind: str) -> str:
    if kind in ("n", "b"):
        return f"CASE WHEN c.rows_ - c.m{i} = 0 THEN 'numeric_empty' ELSE 'numeric_discrete' END"
    if kind in ("f", "d"):
        return (
            f"CASE WHEN c.rows_ - c.m{i} = 0 THEN 'numeric_empty' WHEN c.fr{i} = 0 THEN 'numeric_discrete' "
            f"ELSE 'numeric_continuous' END"
        )
    if kind == "t":
        return "'temporal'"
    if kind == "u":
        return "'unsupported'"
    return f"CASE WHEN c.kw{i} > 0 THEN 'categorical_ordinal' ELSE 'categorical_nominal' END"


def _severity(p: str) -> str:
    return f"CASE WHEN {p} = 0 THEN 'ok' WHEN {p} < 5 THEN 'low' WHEN {p} < 30 THEN 'medium' ELSE 'high' END"


def _per_column(table: str, cols: list[tuple[str, str]], select: str) -> str:
    rows = [
        f"SELECT '{col}' AS column_name, {i} AS column_position, c.m{i} AS null_count, c.rows_ AS rows_, "
        f"{_vtype(i, kind)} AS variable_type FROM c"
        for i, (col, kind) in enumerate(cols)
    ]
    body = "\nUNION ALL\n".join(rows)
    return f"WITH c AS ({_counts_cte(table, cols)}), l AS ({body}),\np AS (SELECT *, {_pct('null_count', 'rows_')} AS null_pct FROM l)\n{select}"


def missing_values_sql(table: str, cols: list[tuple[str, str]]) -> str:
    return _per_column(
        table,
        cols,
        "SELECT column_name, CAST(column_position AS INTEGER) AS column_position, null_count, null_pct, "
        "CAST(row_number() OVER (ORDER BY null_pct DESC, column_position) AS INTEGER) AS rank FROM p",
    )


def diagnosis_sql(table: str, cols: list[tuple[str, str]]) -> str:
    return _per_column(
        table,
        cols,
        "SELECT column_name, CAST(column_position AS INTEGER) AS column_position, variable_type, null_pct, "
        f"{_severity('null_pct')} AS severity FROM p",
    )


def variable_types_sql(table: str, cols: list[tuple[str, str]]) -> str:
    return _per_column(
        table, cols, "SELECT column_name, CAST(column_position AS INTEGER) AS column_position, variable_type FROM p"
    )


def missing_overview_sql(table: str, cols: list[tuple[str, str]]) -> str:
    total = " + ".join(f"c.m{i}" for i in range(len(cols)))
    k = len(cols)
    return (
        f"WITH c AS ({_counts_cte(table, cols)})\n"
        f"SELECT c.rows_ AS row_count, CAST({k} AS INTEGER) AS column_count, c.rows_ * {k} AS cell_count, "
        f"{total} AS null_cells, {_pct(total, f'c.rows_ * {k}')} AS null_pct FROM c"
    )


def value_counts_sql(table: str, cols: list[str], rank: bool = False) -> str:
    blocks = []
    for col in cols:
        blocks.append(
            f"""SELECT '{col}' AS column_name, {col} AS value, count(*) AS value_count,
  {_pct('count(*)', f'(SELECT count({col}) FROM {table})')} AS value_pct
FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}"""
        )
    body = _union(blocks)
    if not rank:
        return body
    return (
        f"SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS INTEGER) "
        f"AS rank FROM ({body}) v"
    )


def distinct_values_sql(table: str, cols: list[str]) -> str:
    return _union([f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM {table} WHERE {c} IS NOT NULL" for c in cols])


def grouped_summary_sql(table: str, key: str, col: str, with_stddev: bool) -> str:
    std = f", {_r('s.sd')} AS stddev" if with_stddev else ""
    return f"""WITH v AS (SELECT {key} AS g, CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) + 0.0 END AS x FROM {table}),
s AS (SELECT g, count(*) AS rows_, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
o AS (SELECT v.g, count_if(v.x < s.q1 - 1.5 * (s.q3 - s.q1) OR v.x > s.q3 + 1.5 * (s.q3 - s.q1)) AS oc
      FROM v JOIN s ON v.g IS NOT DISTINCT FROM s.g GROUP BY v.g)
SELECT s.g AS {key}, s.rows_ AS row_count, s.n AS non_null_count, {_r('s.mean')} AS mean,
  {_r('s.q1')} AS q1, {_r('s.med')} AS median, {_r('s.q3')} AS q3{std},
  {_pct('o.oc', 's.n', 'NULL')} AS outlier_pct
FROM s JOIN o ON s.g IS NOT DISTINCT FROM o.g"""


def outlier_rows_sql(table: str, col: str, keep: list[str]) -> str:
    return f"""WITH f AS ({_stats(table, col, _NUM)})
SELECT {', '.join(keep)}, CASE WHEN CAST({col} AS DOUBLE) < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side
FROM {table}, f
WHERE NOT isnan(CAST({col} AS DOUBLE))
  AND (CAST({col} AS DOUBLE) < f.q1 - 1.5 * (f.q3 - f.q1) OR CAST({col} AS DOUBLE) > f.q3 + 1.5 * (f.q3 - f.q1))"""


EVENTS_VALUE_SUMMARY_SQL = numeric_summary_sql("events", EVENTS_NUMERIC)
LINEITEM_NUMERIC_SUMMARY_SQL = numeric_summary_sql("lineitem", LINEITEM_NUMERIC)
PURCHASE_NUMERIC_SUMMARY_SQL = numeric_summary_sql("purchases", [("price", _NUM), ("quantity", _NUM), ("discount", _NUM)])
SURVEY_NUMERIC_SUMMARY_SQL = numeric_summary_sql("survey_responses", SURVEY_NUMERIC)
PRODUCT_QUARTILES_SQL = _quartile_sql(
    "products", [("list_price", _NUM), ("weight_g", _NUM), ("barcode", _NUM)], ["q1", "median", "q3", "iqr"]
)
PURCHASE_TUKEY_FENCES_SQL = _quartile_sql(
    "purchases", [("price", _NUM), ("quantity", _NUM)], ["q1", "q3", "iqr", "lower_fence", "upper_fence"]
)
OUTLIER_SHARE_SQL = _outlier_share_sql(
    [("purchases", "price", _NUM), ("purchases", "quantity", _NUM), ("survey_responses", "income", _NUM)]
)
SURVEY_MEAN_AND_DISPERSION_SQL = _dispersion_sql(
    "survey_responses", [("age", _NUM), ("income", _NUM), ("recommend_score", _NUM)]
)
PURCHASE_EXTREMES_SQL = _extremes_sql(
    "purchases", [("price", _NUM), ("quantity", _NUM), ("customer_id", _NUM), ("purchase_id", _NUM)]
)
SURVEY_DISTRIBUTION_SHAPE_SQL = _shape_sql("survey_responses", SURVEY_NUMERIC)
CUSTOMER_DISTRIBUTION_SHAPE_SQL = _shape_sql("customer", CUSTOMER_NUMERIC)
PURCHASE_MISSING_VALUES_SQL = missing_values_sql("purchases", PURCHASES_COLUMNS)
PURCHASE_MISSING_OVERVIEW_SQL = missing_overview_sql("purchases", PURCHASES_COLUMNS)
PURCHASE_COLUMN_DIAGNOSIS_SQL = diagnosis_sql("purchases", PURCHASES_COLUMNS)
SURVEY_COLUMN_DIAGNOSIS_SQL = diagnosis_sql("survey_responses", SURVEY_COLUMNS)
PART_VARIABLE_TYPES_SQL = variable_types_sql("part", PART_COLUMNS)
PURCHASE_VALUE_COUNTS_SQL = value_counts_sql("purchases", ["category", "satisfaction", "priority", "payment"])
ORDERS_VALUE_COUNTS_SQL = value_counts_sql("orders", ["o_orderstatus", "o_orderpriority"], rank=True)
PURCHASE_DISTINCT_VALUES_SQL = distinct_values_sql(
    "purchases", ["category", "satisfaction", "priority", "payment", "source_system"]
)
PRICE_SUMMARY_BY_STORE_SQL = (
    "SELECT store_id, row_count, non_null_count, mean, q1, median, q3, outlier_pct FROM ("
    + grouped_summary_sql("purchases", "store_id", "price", with_stddev=False)
    + ") t"
)
PRICE_SUMMARY_BY_CATEGORY_SQL = grouped_summary_sql("purchases", "category", "price", with_stddev=True)
EVENTS_OUTLIERS_SQL = outlier_rows_sql("events", "value", ["event_id", "ts", "value"])


# Column kinds of the remaining tables (x = binary).
PRODUCTS_COLUMNS = [
    ("product_id", "n"), ("sku", "s"), ("name", "s"), ("category", "s"), ("size_label", "s"),
    ("list_price", "d"), ("weight_g", "f"), ("barcode", "n"), ("launched_at", "t"), ("discontinued", "b"),
    ("colors", "u"), ("thumbnail", "x"),
]
STORES_COLUMNS = [
    ("store_id", "n"), ("store_code", "s"), ("city", "s"), ("region", "s"), ("size_class", "s"),
    ("opened_on", "t"), ("floor_area_m2", "f"), ("latitude", "f"), ("longitude", "f"),
    ("manager_code", "s"), ("chain_code", "s"),
]
EMBEDDINGS_COLUMNS = [("vec_id", "n"), ("embedding", "u"), ("label", "n")]
DOCUMENTS_COLUMNS = [("doc_id", "n"), ("text", "s"), ("lang", "s"), ("source", "s"), ("n_chars", "n")]
RETAIL = {
    "purchases": PURCHASES_COLUMNS,
    "survey_responses": SURVEY_COLUMNS,
    "products": PRODUCTS_COLUMNS,
    "stores": STORES_COLUMNS,
}
NUMERIC_KINDS = ("n", "f", "d", "b")


def _distinct_expr(col: str, kind: str) -> str:
    if kind == "u":
        return "CAST(NULL AS BIGINT)"
    if kind == "f":
        return f"count(DISTINCT CASE WHEN isnan({col}) THEN NULL ELSE {col} + 0.0 END)"
    return f"count(DISTINCT {col})"


def _text_expr(col: str, kind: str) -> str:
    return f"lower(hex({col}))" if kind == "x" else col


def _facts_cte(table: str, cols: list[tuple[str, str]]) -> str:
    parts = ["count(*) AS rows_"]
    for i, (col, kind) in enumerate(cols):
        parts.append(f"count_if({_missing(col, kind)}) AS m{i}")
        parts.append(f"{_distinct_expr(col, kind)} AS dc{i}")
        if kind in ("f", "d"):
            x = f"CAST({col} AS DOUBLE)"
            parts.append(f"count_if(NOT {_missing(col, kind)} AND ({x} <> floor({x}) OR isinf({x}))) AS fr{i}")
        if kind in ("s", "x"):
            t = _text_expr(col, kind)
            hits = " OR ".join(f"contains(lower({t}), '{k}')" for k in KEYWORDS)
            parts.append(f"count_if({col} IS NOT NULL AND ({hits})) AS kw{i}")
    return f"SELECT {', '.join(parts)} FROM {table}"


def _fact_rows(table: str, cols: list[tuple[str, str]], table_name: bool = False) -> str:
    label = f"'{table}' AS table_name, " if table_name else ""
    rows = [
        f"SELECT {label}'{col}' AS column_name, {i} AS column_position, '{kind}' AS kind, c.rows_ AS rows_, "
        f"c.m{i} AS null_count, c.dc{i} AS distinct_count, {_vtype(i, 'n' if kind == 'b' else ('s' if kind == 'x' else kind))} "
        f"AS variable_type FROM c"
        for i, (col, kind) in enumerate(cols)
    ]
    return f"(WITH c AS ({_facts_cte(table, cols)}) " + " UNION ALL ".join(rows) + ")"


def column_counts_sql(table: str, cols: list[tuple[str, str]]) -> str:
    return (
        "SELECT column_name, CAST(column_position AS INTEGER) AS column_position, rows_ AS row_count, "
        f"rows_ - null_count AS non_null_count, null_count, {_pct('null_count', 'rows_')} AS null_pct, distinct_count "
        f"FROM {_fact_rows(table, cols)} f"
    )


def distinct_counts_sql(table: str, cols: list[tuple[str, str]]) -> str:
    return f"SELECT column_name, distinct_count FROM {_fact_rows(table, cols)} f"


def embeddings_counts_sql() -> str:
    return (
        f"SELECT column_name, null_count, {_pct('null_count', 'rows_')} AS null_pct, distinct_count, variable_type "
        f"FROM {_fact_rows('embeddings', EMBEDDINGS_COLUMNS)} f"
    )


def retail_variable_types_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT table_name, column_name, variable_type FROM {_fact_rows(t, cols, True)} f" for t, cols in RETAIL.items()
    )


def numeric_discreteness_sql() -> str:
    parts = []
    for t in ("purchases", "products"):
        cols = RETAIL[t]
        parts.append(
            "SELECT table_name, column_name, rows_ - null_count AS non_null_count, "
            "replace(variable_type, 'numeric_', '') AS numeric_kind "
            f"FROM {_fact_rows(t, cols, True)} f WHERE kind IN ('n', 'f', 'd', 'b')"
        )
    return " UNION ALL ".join(parts)


def ordinal_detection_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT table_name, column_name, variable_type FROM {_fact_rows(t, cols, True)} f WHERE kind IN ('s', 'x')"
        for t, cols in RETAIL.items()
    )


def catalog_diagnosis_sql() -> str:
    parts = []
    for t, cols in RETAIL.items():
        parts.append(
            "SELECT table_name, column_name, CAST(column_position AS INTEGER) AS column_position, rows_ AS row_count, "
            f"null_count, {_pct('null_count', 'rows_')} AS null_pct, distinct_count, "
            f"{_severity(_pct('null_count', 'rows_'))} AS severity FROM {_fact_rows(t, cols, True)} f"
        )
    return " UNION ALL ".join(parts)


def _time_value(col: str, kind: str) -> str:
    """A time column as a TIMESTAMP at UTC wall clock; dates at midnight."""
    if kind == "tz":
        return f"timezone('UTC', {col})"
    return f"CAST({col} AS TIMESTAMP)"


def _time_text(col: str, kind: str) -> str:
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    return f"strftime({_time_value(col, kind)}, '%Y-%m-%d %H:%M:%S.%f')"


def _top_block(table: str, col: str, text: str, select: str) -> str:
    return f"""SELECT {select} FROM
  (SELECT count({col}) AS n, count(DISTINCT {col}) AS d FROM {table}) s
  LEFT JOIN (SELECT {text} AS v, count(*) AS c FROM {table} WHERE {col} IS NOT NULL
             GROUP BY 1 ORDER BY c DESC, v ASC LIMIT 1) t ON TRUE"""


def top_values_sql(table: str, cols: list[tuple[str, str]], with_counts: bool = False) -> str:
    blocks = []
    for col, kind in cols:
        text = col if kind == "s" else _time_text(col, kind)
        extra = ", s.d AS distinct_count" if with_counts else ""
        select = (
            f"'{col}' AS column_name, t.v AS top_value, coalesce(t.c, 0) AS top_count, "
            f"{_pct('coalesce(t.c, 0)', 's.n')} AS top_pct{extra}"
        )
        blocks.append(_top_block(table, col, text, select))
    return _union(blocks)


def categorical_summary_sql() -> str:
    cols = [(c, k) for c, k in SURVEY_COLUMNS if k == "s"]
    blocks = []
    for col, _ in cols:
        hits = " OR ".join(f"contains(lower({col}), '{k}')" for k in KEYWORDS)
        select = (
            f"'{col}' AS column_name, s.n AS non_null_count, s.d AS distinct_count, "
            f"CASE WHEN k.hits > 0 THEN 'categorical_ordinal' ELSE 'categorical_nominal' END AS variable_type, "
            f"t.v AS top_value, coalesce(t.c, 0) AS top_count, {_pct('coalesce(t.c, 0)', 's.n')} AS top_pct"
        )
        block = _top_block("survey_responses", col, col, select)
        blocks.append(block.replace(" FROM\n", f" FROM (SELECT count_if({col} IS NOT NULL AND ({hits})) AS hits FROM survey_responses) k,\n", 1))
    return _union(blocks)


def temporal_summary_sql(parts: list[tuple[str, str, str]], fields: list[str]) -> str:
    blocks = []
    for table, col, kind in parts:
        tv = _time_value(col, kind)
        exprs = {
            "table_name": f"'{table}'",
            "column_name": f"'{col}'",
            "non_null_count": "s.n",
            "distinct_count": "s.d",
            "min_time": "e.lo",
            "max_time": "e.hi",
            "span_micros": "epoch_us(e.hi) - epoch_us(e.lo)",
            "top_value": "t.v",
            "top_count": "coalesce(t.c, 0)",
            "top_pct": _pct("coalesce(t.c, 0)", "s.n"),
        }
        select = ", ".join(f"{exprs[f]} AS {f}" for f in fields)
        block = _top_block(table, col, _time_text(col, kind), select)
        blocks.append(block.replace(" FROM\n", f" FROM (SELECT min({tv}) AS lo, max({tv}) AS hi FROM {table}) e,\n", 1))
    return _union(blocks)


def modes_sql(table: str, cols: list[tuple[str, str]], fields: list[str]) -> str:
    blocks = []
    for col, kind in cols:
        if kind == "f":
            key = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} + 0.0 END"
        elif kind == "b":
            key = f"CAST({col} AS INTEGER)"
        else:
            key = col
        exprs = {
            "column_name": f"'{col}'",
            "mode_count": "coalesce(m.mc, 0)",
            "mode_frequency": "coalesce(m.mf, 0)",
            "modes": "CASE WHEN coalesce(m.mc, 0) BETWEEN 1 AND 5 THEN m.ms ELSE CAST([] AS DOUBLE[]) END",
            "modality": "CASE WHEN m.mc = 1 THEN 'unimodal' WHEN m.mc BETWEEN 2 AND 3 THEN 'bimodal' "
            "WHEN m.mc BETWEEN 4 AND 5 THEN 'trimodal' WHEN m.mc >= 6 THEN 'multimodal' END",
        }
        select = ", ".join(f"{exprs[f]} AS {f}" for f in fields)
        blocks.append(
            f"""SELECT {select} FROM (
  SELECT count(*) AS mc, max(c) AS mf, list(CAST(k AS DOUBLE) ORDER BY CAST(k AS DOUBLE)) AS ms FROM (
    SELECT k, c, max(c) OVER () AS top FROM (
      SELECT {key} AS k, count(*) AS c FROM {table} WHERE {key} IS NOT NULL GROUP BY 1) f) g
  WHERE c = top) m"""
        )
    return _union(blocks)


def missing_by_month_sql() -> str:
    blocks = []
    for col, kind in PURCHASES_COLUMNS:
        if col == "purchased_at":
            continue
        blocks.append(
            f"SELECT strftime(purchased_at, '%Y-%m') AS month, '{col}' AS column_name, count(*) AS row_count, "
            f"count_if({_missing(col, kind)}) AS null_count FROM purchases GROUP BY 1"
        )
    body = _union(blocks)
    return (
        f"SELECT month, column_name, row_count, null_count, {_pct('null_count', 'row_count')} AS null_pct, "
        f"{_severity(_pct('null_count', 'row_count'))} AS severity FROM ({body}) b"
    )


def enriched_missing_sql() -> str:
    sides = [("stores", "s", [c for c in STORES_COLUMNS if c[0] != "store_id"]),
             ("products", "p", [c for c in PRODUCTS_COLUMNS if c[0] != "product_id"])]
    select = ", ".join(f"{a}.{c} AS {a}_{c}" for _, a, cols in sides for c, _ in cols)
    joined = (
        f"SELECT {select} FROM purchases x LEFT JOIN stores s ON x.store_id = s.store_id "
        f"LEFT JOIN products p ON x.product_id = p.product_id"
    )
    blocks = []
    for table, a, cols in sides:
        for col, kind in cols:
            blocks.append(
                f"SELECT '{table}' AS source_table, '{col}' AS column_name, count_if({_missing(f'{a}_{col}', kind)}) AS null_count, "
                f"{_pct(f'count_if({_missing(f'{a}_{col}', kind)})', 'count(*)')} AS null_pct FROM j"
            )
    return f"WITH j AS ({joined}) " + " UNION ALL ".join(blocks)


def documents_labels_missing_sql() -> str:
    cols = DOCUMENTS_COLUMNS + [("quality", "n"), ("toxic", "n")]
    joined = "SELECT d.*, l.quality, l.toxic FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id"
    rows = [
        f"SELECT '{col}' AS column_name, {i} AS column_position, count_if({_missing(col, kind)}) AS null_count, "
        f"count(*) AS n FROM j"
        for i, (col, kind) in enumerate(cols)
    ]
    return (
        f"WITH j AS ({joined}), l AS ({' UNION ALL '.join(rows)}), "
        f"p AS (SELECT *, {_pct('null_count', 'n')} AS null_pct FROM l) "
        "SELECT column_name, null_count, null_pct, "
        "CAST(row_number() OVER (ORDER BY null_pct DESC, column_position) AS INTEGER) AS rank FROM p"
    )


def purchase_outlier_rows_sql() -> str:
    f = _stats("purchases", "price", _NUM)
    return f"""WITH f AS ({f})
SELECT purchase_id, store_id, recorded_at, price,
  CASE WHEN price < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side,
  f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM purchases, f
WHERE NOT isnan(price) AND (price < f.q1 - 1.5 * (f.q3 - f.q1) OR price > f.q3 + 1.5 * (f.q3 - f.q1))"""


def stream_missing_sql() -> str:
    return _per_column(
        "purchases",
        PURCHASES_COLUMNS,
        "SELECT column_name, CAST(column_position AS INTEGER) AS column_position, rows_ AS row_count, null_count, "
        "null_pct FROM p",
    )


def stream_column_counts_sql() -> str:
    return (
        "SELECT column_name, rows_ - null_count AS non_null_count, distinct_count "
        f"FROM {_fact_rows('purchases', PURCHASES_COLUMNS)} f WHERE kind <> 'u'"
    )


def stream_moments_sql() -> str:
    blocks = []
    for col in ("price", "quantity"):
        blocks.append(
            f"""SELECT '{col}' AS column_name, s.n AS non_null_count, {_r('s.mean')} AS mean, {_r('s.var')} AS variance,
  {_r('s.sd')} AS stddev, {_r(_skew('s'))} AS skewness, {_r(_kurt('s'))} AS kurtosis
FROM ({_stats('purchases', col, _NUM)}) s"""
        )
    return _union(blocks)


def stream_time_span_sql() -> str:
    blocks = []
    for col, kind in (("purchased_at", "ntz"), ("recorded_at", "tz")):
        tv = _time_value(col, kind)
        blocks.append(
            f"SELECT '{col}' AS column_name, count({col}) AS non_null_count, min({tv}) AS min_time, max({tv}) AS max_time, "
            f"epoch_us(max({tv})) - epoch_us(min({tv})) AS span_micros FROM purchases"
        )
    return _union(blocks)


def stream_diagnosis_sql() -> str:
    return _per_column(
        "survey_responses",
        SURVEY_COLUMNS,
        f"SELECT column_name, variable_type, null_pct, {_severity('null_pct')} AS severity FROM p",
    )


def stream_daily_sql() -> str:
    blocks = []
    for col, kind in (("price", "f"), ("satisfaction", "s"), ("customer_id", "n")):
        blocks.append(
            f"SELECT CAST(purchased_at AS DATE) AS day, '{col}' AS column_name, count(*) AS row_count, "
            f"count_if({_missing(col, kind)}) AS null_count FROM purchases GROUP BY 1"
        )
    return f"SELECT day, column_name, row_count, null_count, {_pct('null_count', 'row_count')} AS null_pct FROM ({_union(blocks)}) b"


PURCHASE_TIME_KINDS = [("purchased_at", "ntz"), ("purchase_date", "date"), ("recorded_at", "tz")]
PURCHASE_TEXT_COLUMNS = [(c, "s") for c, k in PURCHASES_COLUMNS if k == "s"]

PURCHASE_COLUMN_COUNTS_SQL = column_counts_sql("purchases", PURCHASES_COLUMNS)
SURVEY_DISTINCT_COUNTS_SQL = distinct_counts_sql("survey_responses", SURVEY_COLUMNS)
EMBEDDINGS_COLUMN_COUNTS_SQL = embeddings_counts_sql()
RETAIL_VARIABLE_TYPES_SQL = retail_variable_types_sql()
NUMERIC_DISCRETENESS_SQL = numeric_discreteness_sql()
ORDINAL_DETECTION_SQL = ordinal_detection_sql()
CATALOG_DIAGNOSIS_SQL = catalog_diagnosis_sql()
PURCHASE_TOP_VALUES_SQL = top_values_sql(
    "purchases",
    [("category", "s"), ("satisfaction", "s"), ("priority", "s"), ("payment", "s")]
    + PURCHASE_TIME_KINDS
    + [("note", "s"), ("legacy_code", "s"), ("source_system", "s")],
)
DOCUMENTS_TOP_VALUES_SQL = top_values_sql("documents", [("text", "s"), ("lang", "s"), ("source", "s")], with_counts=True)
SURVEY_CATEGORICAL_SUMMARY_SQL = categorical_summary_sql()
PURCHASE_TEMPORAL_SUMMARY_SQL = temporal_summary_sql(
    [("purchases", c, k) for c, k in PURCHASE_TIME_KINDS],
    ["column_name", "non_null_count", "distinct_count", "min_time", "max_time", "span_micros", "top_value",
     "top_count", "top_pct"],
)
TEMPORAL_SPANS_SQL = temporal_summary_sql(
    [("survey_responses", "answered_at", "ntz"), ("products", "launched_at", "ntz"), ("stores", "opened_on", "date")],
    ["table_name", "column_name", "min_time", "max_time", "span_micros"],
)
ORDERS_EVENTS_TIME_SPANS_SQL = temporal_summary_sql(
    [("orders", "o_orderdate", "ntz"), ("lineitem", "l_shipdate", "ntz"), ("events", "ts", "ntz")],
    ["table_name", "column_name", "min_time", "max_time", "span_micros", "distinct_count", "top_value", "top_count",
     "top_pct"],
)
PURCHASE_NUMERIC_MODES_SQL = modes_sql(
    "purchases", [("price", "f"), ("quantity", "n"), ("discount", "d"), ("store_id", "n")],
    ["column_name", "mode_count", "mode_frequency", "modes"],
)
LINEITEM_NUMERIC_MODES_SQL = modes_sql(
    "lineitem", [(c, "f" if c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax") else "n") for c, _ in LINEITEM_NUMERIC],
    ["column_name", "mode_count", "mode_frequency", "modes", "modality"],
)
SURVEY_MODALITY_SQL = modes_sql(
    "survey_responses", [(c, "f" if c == "income" else ("b" if k == _BOOL else "n")) for c, k in SURVEY_NUMERIC],
    ["column_name", "mode_count", "modality"],
)
PURCHASE_MISSING_BY_MONTH_SQL = missing_by_month_sql()
ENRICHED_PURCHASE_MISSING_SQL = enriched_missing_sql()
DOCUMENTS_LABELS_MISSING_SQL = documents_labels_missing_sql()
PURCHASE_OUTLIER_ROWS_SQL = purchase_outlier_rows_sql()
STREAM_MISSING_VALUES_SQL = stream_missing_sql()
STREAM_COLUMN_COUNTS_SQL = stream_column_counts_sql()
STREAM_NUMERIC_MOMENTS_SQL = stream_moments_sql()
STREAM_VALUE_COUNTS_SQL = value_counts_sql("purchases", ["category", "satisfaction", "payment"])
STREAM_TOP_VALUES_SQL = top_values_sql("purchases", PURCHASE_TEXT_COLUMNS)
STREAM_TIME_SPAN_SQL = stream_time_span_sql()
STREAM_PRICE_SUMMARY_SQL = numeric_summary_sql("purchases", [("price", _NUM)])
STREAM_SURVEY_DIAGNOSIS_SQL = stream_diagnosis_sql()
STREAM_OUTLIER_SHARE_SQL = (
    "SELECT column_name, non_null_count, outlier_count, outlier_pct FROM ("
    + _outlier_share_sql([("purchases", "price", _NUM)])
    + ") o"
)
STREAM_DAILY_NULL_COUNTS_SQL = stream_daily_sql()

MISSING_STORE_DAYS_SQL = """
WITH expected AS (
    SELECT store_id, unnest(generate_series(greatest(coalesce(opened_on, DATE '2024-01-01'), DATE '2024-01-01')::TIMESTAMP, TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM stores
), unsold AS (
    SELECT * FROM expected ANTI JOIN (SELECT DISTINCT store_id, purchased_at::DATE AS day FROM purchases) USING (store_id, day)
), runs AS (
    SELECT store_id, day, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT AS run FROM unsold
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count FROM runs GROUP BY store_id, run
"""

CLEAN_PURCHASES_SQL = r"""
WITH newest AS (
    SELECT DISTINCT ON (purchase_id) * FROM purchases ORDER BY purchase_id, recorded_at DESC
), timed AS (
    SELECT * REPLACE (CASE WHEN purchased_at NOT IN (TIMESTAMP '1970-01-01', TIMESTAMP '2099-12-31') THEN purchased_at END AS purchased_at),
        trim(regexp_replace(strip_accents(lower(satisfaction)), '[\s\x{a0}\x{3000}]+', ' ', 'g')) AS label
    FROM newest
)
SELECT t.* EXCLUDE (label) REPLACE (
    nullif(store_id, 0) AS store_id,
    CASE WHEN NOT isnan(price) THEN price END AS price,
    purchased_at::DATE AS purchase_date,
    coalesce(p.category, nullif(regexp_replace(lower(t.category), '^[\s\x{a0}\x{3000}]+|[\s\x{a0}\x{3000}]+$', '', 'g'), '')) AS category,
    lower(payment) AS payment,
    CASE WHEN label IN ('very poor', 'poor', 'fair', 'good', 'excellent') THEN label END AS satisfaction)
FROM timed t LEFT JOIN (SELECT product_id, category FROM products) p USING (product_id)
"""
