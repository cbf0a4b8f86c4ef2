"""Reference SQL (DuckDB dialect) stating what the jobs compute, used to test them.

Each constant is one query over the raw tables registered as views under their
table names (feed_a_orders, feed_b_transactions, department_map, region_map,
report_requests). They are written independently of the Spark plans: keep-first
is a ``row_number`` window here and a struct-minimum aggregate in the library,
dates go through ``try_strptime`` instead of ``try_to_date``, and so on, so an
agreement between the two is evidence about both.

Money is compared as double at the boundary; counts are cast to BIGINT
because DuckDB's integer sums are HUGEINT.
"""

from __future__ import annotations

from ledgerline.functions.text import NA_TOKENS, WHITESPACE_CHARS

_TOKENS = ", ".join("'" + t + "'" for t in NA_TOKENS)
_WS = WHITESPACE_CHARS
_NUMERAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({_TOKENS}))"


def _nullify(x: str) -> str:
    return f"CASE WHEN {_missing(x)} THEN NULL ELSE {x} END"


def _strip(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def _number(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{_NUMERAL}') THEN TRY_CAST({s} AS DOUBLE) END"


def _whole(x: str) -> str:
    return f"TRY_CAST(trunc({_number(x)}) AS BIGINT)"


def _r(x: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def _date(x: str, order: str) -> str:
    if order == "ymd":
        pat, y, m, d = r"(\d{4})-(\d{1,2})-(\d{1,2})", 1, 2, 3
    else:
        pat, y, m, d = r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 2, 1
    iso = (f"regexp_extract({x}, '^{pat}$', {y}) || '-' || lpad(regexp_extract({x}, '^{pat}$', {m}), 2, '0')"
           f" || '-' || lpad(regexp_extract({x}, '^{pat}$', {d}), 2, '0')")
    return (f"CASE WHEN regexp_full_match({x}, '{pat}') AND regexp_extract({x}, '^{pat}$', {y}) <> '0000' "
            f"THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END")


_CLEAN_A = f"""
clean_a AS (
  SELECT
    {_nullify('order_id')} AS order_id,
    {_date(_nullify('order_date'), 'ymd')} AS order_date,
    {_strip(_nullify('product_name'))} AS product_name,
    {_strip(_nullify('category'))} AS category,
    {_whole(_nullify('quantity'))} AS quantity,
    {_r(_number(_nullify('unit_price_inr')), 2)} AS unit_price_inr,
    CASE WHEN {_missing('region')} THEN 'Unknown' ELSE region END AS region,
    {_nullify('payment_mode')} AS payment_mode,
    'Company A' AS source_company,
    ingest_seq
  FROM feed_a_orders
  WHERE {_whole(_nullify('quantity'))} IS NOT NULL
)"""

_CLEAN_B = f"""
clean_b AS (
  SELECT
    b.transactionId AS order_id,
    {_date('b.txnDate', 'dmy')} AS order_date,
    {_strip('b.itemName')} AS product_name,
    coalesce(dm.category, 'Unmapped') AS category,
    {_whole('b.qtySold')} AS quantity,
    {_r(_number('b.unitPriceUsd') + ' * 83.0', 2)} AS unit_price_inr,
    coalesce(rm.region, 'Unknown') AS region,
    b.paymentType AS payment_mode,
    'Company B' AS source_company,
    b.ingest_seq
  FROM feed_b_transactions b
  LEFT JOIN department_map dm ON dm.department = b.department
  LEFT JOIN region_map rm ON rm.sales_region = b.salesRegion
  WHERE {_whole('b.qtySold')} IS NOT NULL
)"""

_STACKED = """
stacked AS (
  SELECT *, 1 AS source_rank FROM clean_a
  UNION ALL
  SELECT *, 2 AS source_rank FROM clean_b
)"""

_KEPT = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_rank, ingest_seq) AS rn FROM stacked
  ) WHERE rn = 1
)"""

_SILVER = f"""
silver AS (
  SELECT
    {_nullify('order_id')} AS order_id, order_date, {_nullify('product_name')} AS product_name,
    {_nullify('category')} AS category, quantity, unit_price_inr, {_nullify('region')} AS region,
    {_nullify('payment_mode')} AS payment_mode, {_nullify('source_company')} AS source_company,
    CAST({_r('quantity * unit_price_inr', 2)} AS DECIMAL(18,2)) AS line_total_inr
  FROM kept
)"""

_PREFIX = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _KEPT, _SILVER])

_ORDERS = "CAST(count(order_id) AS BIGINT)"
_REVENUE = "CAST(coalesce(sum(line_total_inr), 0) AS DOUBLE)"
_UNITS = "CAST(coalesce(sum(quantity), 0) AS BIGINT)"
_MONTH = "coalesce(strftime(order_date, '%Y-%m'), 'NaT')"


def _avg(rev: str = "total_revenue_inr", orders: str = "total_orders") -> str:
    return f"CASE WHEN {orders} = 0 THEN NULL ELSE {_r(f'{rev} / {orders}', 2)} END"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) = 0 OR ({whole}) IS NULL THEN NULL ELSE {_r(f'100.0 * ({part}) / ({whole})', 1)} END"


def _with(body: str) -> str:
    return _PREFIX + "\n" + body


CLEAN_FEED_A_SQL = "WITH " + _CLEAN_A + "\nSELECT * FROM clean_a"

CLEAN_FEED_B_SQL = "WITH " + _CLEAN_B + "\nSELECT * FROM clean_b"

UNION_SOURCES_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED]) + "\nSELECT * FROM stacked"

DEDUPE_KEEP_FIRST_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _KEPT]) + "\nSELECT * FROM kept"

BRONZE_TO_SILVER_SQL = _with("SELECT * FROM silver ORDER BY order_date NULLS LAST, order_id")

LINE_TOTALS_SQL = _with(f"""SELECT order_id, source_company, quantity, unit_price_inr,
  CAST({_r('quantity * unit_price_inr', 2)} AS DECIMAL(18,2)) AS line_total_inr FROM kept""")

_COUNTERS = f"""
counters AS (
  SELECT 'Company A' AS source,
    CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(*) FILTER (WHERE {_whole(_nullify('quantity'))} IS NOT NULL) AS BIGINT) AS cleaned_rows,
    CAST(count(*) FILTER (WHERE {_date(_nullify('order_date'), 'ymd')} IS NULL) AS BIGINT) AS bad_dates,
    CAST(count(*) FILTER (WHERE {_whole(_nullify('quantity'))} IS NULL) AS BIGINT) AS missing_quantity,
    CAST(count(*) FILTER (WHERE {_whole(_nullify('quantity'))} IS NOT NULL AND {_missing('region')}) AS BIGINT)
      AS missing_region,
    CAST(0 AS BIGINT) AS unmapped_department
  FROM feed_a_orders
  UNION ALL
  SELECT 'Company B',
    CAST(count(*) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_whole('qtySold')} IS NOT NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_date('txnDate', 'dmy')} IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_whole('qtySold')} IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_whole('qtySold')} IS NOT NULL AND salesRegion IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE {_whole('qtySold')} IS NOT NULL
      AND (department IS NULL OR department NOT IN (SELECT department FROM department_map))) AS BIGINT)
  FROM feed_b_transactions
)"""

_QUALITY_ROWS = """
SELECT source, 'bad_dates' AS metric, bad_dates AS value FROM counters
UNION ALL SELECT source, 'missing_quantity', missing_quantity FROM counters
UNION ALL SELECT source, 'missing_region', missing_region FROM counters
UNION ALL SELECT source, 'unmapped_department', unmapped_department FROM counters WHERE source = 'Company B'"""

_RECON_ROWS = """
SELECT source, 'raw_rows' AS metric, raw_rows AS value FROM counters
UNION ALL SELECT source, 'cleaned_rows', cleaned_rows FROM counters
UNION ALL SELECT 'all', 'cleaned_rows', CAST(sum(cleaned_rows) AS BIGINT) FROM counters
UNION ALL SELECT 'all', 'duplicates_removed', CAST((SELECT sum(cleaned_rows) FROM counters) - (SELECT count(*) FROM silver) AS BIGINT)
UNION ALL SELECT 'all', 'silver_rows', CAST((SELECT count(*) FROM silver) AS BIGINT)"""

QUALITY_COUNTS_SQL = "WITH " + _COUNTERS + _QUALITY_ROWS

ROW_RECONCILIATION_SQL = _PREFIX + "," + _COUNTERS + _RECON_ROWS

QUALITY_REPORT_SQL = _PREFIX + "," + _COUNTERS + _QUALITY_ROWS + "\nUNION ALL" + _RECON_ROWS

DUPLICATE_COUNT_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _KEPT]) + """
SELECT CAST((SELECT count(*) FROM stacked) - (SELECT count(*) FROM kept) AS BIGINT) AS duplicates_removed,
  CAST((SELECT count(*) FROM stacked WHERE source_rank = 1) - (SELECT count(*) FROM kept WHERE source_rank = 1) AS BIGINT)
    AS removed_from_a,
  CAST((SELECT count(*) FROM stacked WHERE source_rank = 2) - (SELECT count(*) FROM kept WHERE source_rank = 2) AS BIGINT)
    AS removed_from_b"""

MONTHLY_REVENUE_SQL = _with(f"""SELECT month, total_orders, total_revenue_inr, {_avg()} AS avg_order_value_inr FROM (
  SELECT {_MONTH} AS month, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr FROM silver GROUP BY 1
) ORDER BY month""")

CATEGORY_PERFORMANCE_SQL = _with(f"""SELECT category, total_units_sold, total_revenue_inr, num_orders,
  {_avg(orders='num_orders')} AS avg_order_value_inr FROM (
  SELECT category, {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr, {_ORDERS} AS num_orders
  FROM silver WHERE category IS NOT NULL GROUP BY 1
) ORDER BY total_revenue_inr DESC, category""")

REGION_PERFORMANCE_SQL = _with(f"""SELECT region, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE region IS NOT NULL GROUP BY 1 ORDER BY total_revenue_inr DESC, region""")

COMPANY_COMPARISON_SQL = _with(f"""SELECT source_company, total_orders, total_units_sold, total_revenue_inr,
  {_avg()} AS avg_order_value_inr FROM (
  SELECT source_company, {_ORDERS} AS total_orders, {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE source_company IS NOT NULL GROUP BY 1
) ORDER BY source_company""")

PAYMENT_MODE_SUMMARY_SQL = _with(f"""SELECT payment_mode, total_orders, total_revenue_inr,
  {_pct('total_revenue_inr', 'sum(total_revenue_inr) OVER ()')} AS pct_of_total_revenue FROM (
  SELECT payment_mode, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE payment_mode IS NOT NULL GROUP BY 1
) ORDER BY total_revenue_inr DESC, payment_mode""")

_PRODUCT_TOTALS = f"""SELECT product_name, category, source_company, {_ORDERS} AS total_orders,
  {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr FROM silver
  WHERE product_name IS NOT NULL AND category IS NOT NULL AND source_company IS NOT NULL GROUP BY 1, 2, 3"""

PRODUCT_TOTALS_SQL = _with(_PRODUCT_TOTALS)

TOP_PRODUCTS_SQL = _with(f"""SELECT product_name, category, source_company, total_units_sold, total_revenue_inr
  FROM ({_PRODUCT_TOTALS}) ORDER BY total_revenue_inr DESC, product_name, category, source_company LIMIT 15""")

AVG_ORDER_VALUE_SQL = _with(f"""SELECT month, source_company, total_orders, total_revenue_inr,
  {_avg()} AS avg_order_value_inr FROM (
  SELECT {_MONTH} AS month, source_company, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE source_company IS NOT NULL GROUP BY 1, 2)""")

SHARE_OF_TOTAL_SQL = _with(f"""SELECT category, total_revenue_inr,
  {_pct('total_revenue_inr', 'sum(total_revenue_inr) OVER ()')} AS pct_of_total FROM (
  SELECT category, {_REVENUE} AS total_revenue_inr FROM silver WHERE category IS NOT NULL GROUP BY 1)""")

MONTHLY_REVENUE_BY_COMPANY_SQL = _with(f"""SELECT month, source_company, total_orders, total_units_sold,
  total_revenue_inr, {_avg()} AS avg_order_value_inr FROM (
  SELECT strftime(order_date, '%Y-%m') AS month, source_company, {_ORDERS} AS total_orders,
    {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE order_date IS NOT NULL AND source_company IS NOT NULL GROUP BY 1, 2)""")

REGION_CATEGORY_REVENUE_SQL = _with(f"""SELECT region, category, {_ORDERS} AS total_orders,
  {_REVENUE} AS total_revenue_inr FROM silver WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2""")

_MONTHLY_DATED = f"""
monthly AS (
  SELECT strftime(order_date, '%Y-%m') AS month, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
    {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr, coalesce(sum(line_total_inr), 0) AS revenue_exact
  FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2
)"""

MONTH_OVER_MONTH_GROWTH_SQL = _PREFIX + "," + _MONTHLY_DATED + f"""
SELECT m.month, m.total_revenue_inr, p.total_revenue_inr AS prev_revenue_inr,
  {_pct('m.total_revenue_inr - p.total_revenue_inr', 'p.total_revenue_inr')} AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)"""

ROLLING_THREE_MONTH_REVENUE_SQL = _PREFIX + "," + _MONTHLY_DATED + """
SELECT m.month, CAST(sum(w.revenue_exact) AS DOUBLE) AS revenue_3m, CAST(sum(w.total_orders) AS BIGINT) AS orders_3m
FROM monthly m JOIN monthly w
  ON w.month_start BETWEEN CAST(m.month_start - INTERVAL 2 MONTH AS DATE) AND m.month_start
GROUP BY m.month"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _with(f"""SELECT category, CAST(rank AS INTEGER) AS rank, product_name,
  source_company, total_units_sold, total_revenue_inr FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue_inr DESC, product_name, source_company)
    AS rank FROM (
    SELECT category, product_name, source_company, {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr
    FROM silver WHERE category IS NOT NULL AND product_name IS NOT NULL AND source_company IS NOT NULL
    GROUP BY 1, 2, 3)
) WHERE rank <= 5""")

TOP_PRODUCTS_BY_MONTH_SQL = _with(f"""SELECT month, CAST(rank AS INTEGER) AS rank, product_name, category,
  source_company, total_revenue_inr FROM (
  SELECT *, row_number() OVER (PARTITION BY month
    ORDER BY total_revenue_inr DESC, product_name, category, source_company) AS rank FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, product_name, category, source_company,
      {_REVENUE} AS total_revenue_inr
    FROM silver WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      AND source_company IS NOT NULL
    GROUP BY 1, 2, 3, 4)
) WHERE rank <= 5""")

REVENUE_ROLLUP_SQL = _with(f"""SELECT CAST(2 - grouping(source_company) - grouping(category) AS INTEGER) AS level,
  source_company, category, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE category IS NOT NULL AND source_company IS NOT NULL
  GROUP BY ROLLUP (source_company, category)""")

PAYMENT_MIX_BY_REGION_SQL = _with(f"""SELECT region, payment_mode, total_orders, total_revenue_inr,
  {_pct('total_revenue_inr', 'sum(total_revenue_inr) OVER (PARTITION BY region)')} AS pct_of_region FROM (
  SELECT region, payment_mode, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr
  FROM silver WHERE region IS NOT NULL AND payment_mode IS NOT NULL GROUP BY 1, 2)""")

PAYMENT_MODE_TREND_SQL = _with(f"""SELECT month, payment_mode, total_orders, total_revenue_inr,
  {_pct('total_revenue_inr', 'sum(total_revenue_inr) OVER (PARTITION BY month)')} AS pct_of_month FROM (
  SELECT strftime(order_date, '%Y-%m') AS month, payment_mode, {_ORDERS} AS total_orders,
    {_REVENUE} AS total_revenue_inr
  FROM silver WHERE order_date IS NOT NULL AND payment_mode IS NOT NULL GROUP BY 1, 2)""")

COMPANY_SHARE_BY_MONTH_SQL = _with(f"""SELECT month, revenue_a, revenue_b,
  {_pct('revenue_a', 'revenue_a + revenue_b')} AS share_a_pct FROM (
  SELECT strftime(order_date, '%Y-%m') AS month,
    CAST(coalesce(sum(line_total_inr) FILTER (WHERE source_company = 'Company A'), 0) AS DOUBLE) AS revenue_a,
    CAST(coalesce(sum(line_total_inr) FILTER (WHERE source_company = 'Company B'), 0) AS DOUBLE) AS revenue_b
  FROM silver WHERE order_date IS NOT NULL AND source_company IS NOT NULL GROUP BY 1)""")

PRODUCT_FIRST_SEEN_MONTH_SQL = _with(f"""SELECT source_company, product_name,
  min(strftime(order_date, '%Y-%m')) AS first_month, max(strftime(order_date, '%Y-%m')) AS last_month,
  CAST(count(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) AS active_months, {_ORDERS} AS total_orders
  FROM silver WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND source_company IS NOT NULL
  GROUP BY 1, 2""")

WEEKDAY_REVENUE_SQL = _with(f"""SELECT weekday, total_orders, total_revenue_inr, {_avg()} AS avg_order_value_inr
  FROM (SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, {_ORDERS} AS total_orders,
    {_REVENUE} AS total_revenue_inr FROM silver WHERE order_date IS NOT NULL GROUP BY 1)""")

CATEGORY_MONTHLY_REVENUE_SQL = _with(f"""SELECT {_MONTH} AS month, category, {_ORDERS} AS total_orders,
  {_UNITS} AS total_units_sold, {_REVENUE} AS total_revenue_inr FROM silver WHERE category IS NOT NULL
  GROUP BY 1, 2""")

REGION_MONTHLY_REVENUE_SQL = _with(f"""SELECT {_MONTH} AS month, region, {_ORDERS} AS total_orders,
  {_REVENUE} AS total_revenue_inr FROM silver WHERE region IS NOT NULL GROUP BY 1, 2""")

DAILY_REVENUE_SQL = _with(f"""SELECT order_date, {_ORDERS} AS total_orders, {_UNITS} AS total_units_sold,
  {_REVENUE} AS total_revenue_inr FROM silver WHERE order_date IS NOT NULL GROUP BY 1""")

UNKNOWN_REGION_SHARE_BY_MONTH_SQL = _with(f"""SELECT month, source_company, rows, unknown_rows,
  {_pct('unknown_rows', 'rows')} AS unknown_pct FROM (
  SELECT {_MONTH} AS month, source_company, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE region = 'Unknown') AS BIGINT) AS unknown_rows
  FROM silver WHERE source_company IS NOT NULL GROUP BY 1, 2)""")

NEGATIVE_QUANTITY_LINES_SQL = _with(f"""SELECT {_MONTH} AS month, source_company, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_lines, {_UNITS} AS units,
  {_REVENUE} AS total_revenue_inr
  FROM silver WHERE quantity <= 0 AND source_company IS NOT NULL GROUP BY 1, 2""")

ORDERS_WITHOUT_PRICE_SQL = _with(f"""SELECT month, source_company, rows, unpriced_rows, unpriced_units,
  {_pct('unpriced_rows', 'rows')} AS unpriced_pct FROM (
  SELECT {_MONTH} AS month, source_company, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE unit_price_inr IS NULL) AS BIGINT) AS unpriced_rows,
    CAST(coalesce(sum(quantity) FILTER (WHERE unit_price_inr IS NULL), 0) AS BIGINT) AS unpriced_units
  FROM silver WHERE source_company IS NOT NULL GROUP BY 1, 2)""")

PRODUCT_PRICE_SPREAD_SQL = _with("""SELECT source_company, product_name, CAST(count(*) AS BIGINT) AS rows,
  min(unit_price_inr) AS min_price, max(unit_price_inr) AS max_price,
  CAST(count(DISTINCT unit_price_inr) AS BIGINT) AS distinct_prices, avg(unit_price_inr) AS avg_price,
  CASE WHEN min(unit_price_inr) > 0 THEN max(unit_price_inr) / min(unit_price_inr) END AS spread_ratio
  FROM silver WHERE product_name IS NOT NULL AND unit_price_inr IS NOT NULL AND source_company IS NOT NULL
  GROUP BY 1, 2""")

REPORT_OVERVIEW_SQL = _with("""SELECT CAST(count(*) AS BIGINT) AS total_orders,
  CAST(round(sum(line_total_inr), 2) AS DOUBLE) AS total_revenue_inr,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  CAST(count(DISTINCT source_company) AS BIGINT) AS num_companies,
  CAST(count(DISTINCT category) AS BIGINT) AS num_categories FROM silver""")

_RAW_LINES = f"""
lines AS (
  SELECT 'Company A' AS source, ingest_seq, any_value(order_id) AS order_id, any_value(order_date) AS raw_date,
    any_value(quantity) AS raw_quantity, any_value(received_at) AS received_at,
    {_date(_nullify('any_value(order_date)'), 'ymd')} AS order_date,
    {_missing('any_value(quantity)')} AS qty_missing
  FROM feed_a_orders GROUP BY ingest_seq
  UNION ALL
  SELECT 'Company B', ingest_seq, any_value(transactionId), any_value(txnDate), any_value(qtySold),
    any_value(received_at), {_date('any_value(txnDate)', 'dmy')}, any_value(qtySold) IS NULL
  FROM feed_b_transactions GROUP BY ingest_seq
)"""

PARSE_ORDER_DATES_SQL = "WITH " + _RAW_LINES + """
SELECT source, ingest_seq, raw_date, order_date, order_date IS NULL AS is_bad FROM lines"""

COERCE_QUANTITIES_SQL = "WITH " + _RAW_LINES + f"""
SELECT source, ingest_seq, raw_quantity, {_number('raw_quantity')} AS number, {_whole('raw_quantity')} AS quantity,
  {_whole('raw_quantity')} IS NOT NULL AS kept FROM lines"""

REJECTED_ROWS_QUARANTINE_SQL = "WITH " + _RAW_LINES + f"""
SELECT source, ingest_seq, order_id, raw_quantity,
  CASE WHEN qty_missing THEN 'missing_quantity' ELSE 'invalid_quantity' END AS reason, received_at
FROM lines WHERE {_whole('raw_quantity')} IS NULL"""

LATE_ARRIVAL_PROFILE_SQL = "WITH " + _RAW_LINES + """,
d AS (SELECT source, strftime(order_date, '%Y-%m') AS month,
  CAST(timezone('UTC', received_at) AS DATE) - order_date AS delay_days FROM lines WHERE order_date IS NOT NULL)
SELECT source, month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE delay_days > 7) AS BIGINT) AS rows_late,
  CAST(count(*) FILTER (WHERE delay_days > 30) AS BIGINT) AS rows_very_late,
  CAST(max(delay_days) AS INTEGER) AS max_delay_days FROM d GROUP BY 1, 2"""

MAP_CATEGORY_SQL = """SELECT b.department, coalesce(any_value(dm.category), 'Unmapped') AS category,
  CAST(count(*) AS BIGINT) AS rows
FROM feed_b_transactions b LEFT JOIN department_map dm ON dm.department = b.department GROUP BY b.department"""

MAP_REGION_SQL = f"""SELECT 'Company A' AS source, region AS raw_region,
  CASE WHEN {_missing('region')} THEN 'Unknown' ELSE region END AS region, CAST(count(*) AS BIGINT) AS rows
FROM feed_a_orders GROUP BY region
UNION ALL
SELECT 'Company B', b.salesRegion, coalesce(any_value(rm.region), 'Unknown'), CAST(count(*) AS BIGINT)
FROM feed_b_transactions b LEFT JOIN region_map rm ON rm.sales_region = b.salesRegion GROUP BY b.salesRegion"""

TRIM_PRODUCT_NAMES_SQL = f"""SELECT 'Company A' AS source, product_name AS raw_name, {_strip('product_name')} AS name,
  CAST(count(*) AS BIGINT) AS rows FROM feed_a_orders WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'Company B', itemName, {_strip('itemName')}, CAST(count(*) AS BIGINT)
FROM feed_b_transactions WHERE itemName IS NOT NULL GROUP BY itemName"""

CONVERT_UNIT_PRICES_SQL = f"""SELECT DISTINCT 'Company A' AS source, unit_price_inr AS raw_price,
  {_r(_number('unit_price_inr'), 2)} AS unit_price_inr FROM feed_a_orders
UNION ALL
SELECT DISTINCT 'Company B', unitPriceUsd, {_r(_number('unitPriceUsd') + ' * 83.0', 2)} FROM feed_b_transactions"""

EXACT_REPLAY_COUNT_SQL = """SELECT source, raw_rows, distinct_rows, raw_rows - distinct_rows AS replayed_rows FROM (
  SELECT 'Company A' AS source, CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(DISTINCT ingest_seq) AS BIGINT) AS distinct_rows FROM feed_a_orders
  UNION ALL
  SELECT 'Company B', CAST(count(*) AS BIGINT), CAST(count(DISTINCT ingest_seq) AS BIGINT) FROM feed_b_transactions)"""

CROSS_FEED_ID_COLLISIONS_SQL = """SELECT a.order_id, a.rows_a, b.rows_b FROM
  (SELECT order_id, CAST(count(*) AS BIGINT) AS rows_a FROM feed_a_orders
   WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY 1) a
JOIN (SELECT transactionId AS order_id, CAST(count(*) AS BIGINT) AS rows_b FROM feed_b_transactions
   WHERE transactionId IS NOT NULL AND transactionId <> '' GROUP BY 1) b USING (order_id)"""

UNMAPPED_VOCABULARY_SQL = """SELECT 'department' AS field, department AS value, CAST(count(*) AS BIGINT) AS rows
FROM feed_b_transactions WHERE department IS NOT NULL
  AND department NOT IN (SELECT department FROM department_map WHERE department IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'salesRegion', salesRegion, CAST(count(*) AS BIGINT) FROM feed_b_transactions WHERE salesRegion IS NOT NULL
  AND salesRegion NOT IN (SELECT sales_region FROM region_map WHERE sales_region IS NOT NULL) GROUP BY 2"""

BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED]) + """
SELECT source_company, lines, CAST(count(*) AS BIGINT) AS orders FROM (
  SELECT source_company, order_id, CAST(count(DISTINCT ingest_seq) AS INTEGER) AS lines
  FROM stacked WHERE order_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2"""

DUPLICATE_ORDER_AUDIT_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _KEPT]) + """
SELECT s.order_id, s.rows_a, s.rows_b, s.distinct_lines, k.source_company AS kept_source,
  k.ingest_seq AS kept_ingest_seq FROM (
  SELECT order_id, CAST(count(*) FILTER (WHERE source_rank = 1) AS BIGINT) AS rows_a,
    CAST(count(*) FILTER (WHERE source_rank = 2) AS BIGINT) AS rows_b,
    CAST(count(DISTINCT (source_rank, ingest_seq)) AS BIGINT) AS distinct_lines
  FROM stacked WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) s
JOIN kept k ON k.order_id = s.order_id"""

DEDUPE_LINE_LOSS_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _KEPT]) + f"""
SELECT d.source_company, CAST(count(*) AS BIGINT) AS dropped_rows,
  CAST(count(*) FILTER (WHERE d.product_name IS DISTINCT FROM k.product_name) AS BIGINT) AS dropped_other_product,
  CAST(coalesce(sum(CAST({_r('d.quantity * d.unit_price_inr', 2)} AS DECIMAL(18,2))), 0) AS DOUBLE)
    AS dropped_revenue_inr
FROM (SELECT DISTINCT ON (source_rank, ingest_seq) * FROM stacked) d
JOIN kept k ON k.order_id IS NOT DISTINCT FROM d.order_id
WHERE NOT (d.source_rank = k.source_rank AND d.ingest_seq = k.ingest_seq)
GROUP BY 1"""

CATEGORY_REVENUE_TREND_FIT_SQL = _with("""SELECT category, CAST(count(*) AS BIGINT) AS n_months,
  CASE WHEN count(*) >= 2 THEN regr_slope(y, t) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(y, t) END AS intercept,
  CASE WHEN count(*) >= 2 THEN regr_intercept(y, t) + regr_slope(y, t) * (max(t) + 1) END AS forecast_next
FROM (SELECT category, (year(order_date) - 2023) * 12 + month(order_date) - 1 AS t,
        CAST(coalesce(sum(line_total_inr), 0) AS DOUBLE) AS y
      FROM silver WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
GROUP BY category""")

_TOP15 = f"""
top15 AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue_inr DESC, product_name, category, source_company) AS pos
  FROM ({_PRODUCT_TOTALS}) ORDER BY pos LIMIT 15
)"""

REPORT_VALID_CATEGORIES_SQL = _PREFIX + "," + _TOP15 + """
SELECT DISTINCT category FROM top15 WHERE category IS NOT NULL ORDER BY category"""

REPORT_TOP_PRODUCTS_SQL = _PREFIX + "," + _TOP15 + """
SELECT r.request_id, CAST(t.pos AS INTEGER) AS position, t.product_name, t.category, t.source_company,
  t.total_units_sold, t.total_revenue_inr
FROM report_requests r JOIN top15 t ON t.pos <= coalesce(r.limit_n, 15)
WHERE r.report = 'top_products' AND (r.category IS NULL OR r.category = '') AND coalesce(r.limit_n, 15) > 0"""

REPORT_TOP_IN_CATEGORY_SQL = _PREFIX + "," + _TOP15 + """
SELECT request_id, CAST(position AS INTEGER) AS position, product_name, category, source_company,
  total_units_sold, total_revenue_inr FROM (
  SELECT r.request_id, coalesce(r.limit_n, 15) AS n, t.*,
    row_number() OVER (PARTITION BY r.request_id ORDER BY t.pos) AS position
  FROM report_requests r JOIN top15 t ON t.category = r.category
  WHERE r.report = 'top_products' AND r.category IS NOT NULL AND r.category <> '' AND coalesce(r.limit_n, 15) > 0
) WHERE position <= n"""

REPORT_ONE_MONTH_SQL = _with(f"""SELECT r.request_id, m.month, m.total_orders, m.total_revenue_inr,
  m.avg_order_value_inr
FROM report_requests r JOIN (
  SELECT month, total_orders, total_revenue_inr, {_avg()} AS avg_order_value_inr FROM (
    SELECT {_MONTH} AS month, {_ORDERS} AS total_orders, {_REVENUE} AS total_revenue_inr FROM silver GROUP BY 1)
) m ON (r.month IS NULL OR r.month = '' OR r.month = m.month)
WHERE r.report = 'monthly'""")


_SPLIT_NAMES = f"""
named AS (SELECT source_company, unit_price_inr,
  list_filter(regexp_split_to_array(lower(product_name), '[{_WS}]+'), lambda x: x <> '') AS words
  FROM silver WHERE product_name IS NOT NULL AND unit_price_inr IS NOT NULL)"""

COMPANY_PRICE_GAP_SQL = _PREFIX + "," + _SPLIT_NAMES + """
SELECT item, brands_a, brands_b, avg_price_a, avg_price_b,
  CASE WHEN avg_price_a <> 0 THEN (avg_price_b / avg_price_a - 1) * 100 END AS gap_pct FROM (
  SELECT array_to_string(words[2:], ' ') AS item,
    count(DISTINCT words[1]) FILTER (source_company = 'Company A') AS brands_a,
    count(DISTINCT words[1]) FILTER (source_company = 'Company B') AS brands_b,
    avg(unit_price_inr) FILTER (source_company = 'Company A') AS avg_price_a,
    avg(unit_price_inr) FILTER (source_company = 'Company B') AS avg_price_b
  FROM named WHERE len(words) > 1 GROUP BY 1)
WHERE brands_a > 0 AND brands_b > 0"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED]) + f""",
baskets AS (SELECT DISTINCT source_company AS c, order_id AS o, product_name AS p FROM stacked
  WHERE NOT {_missing('order_id')} AND NOT {_missing('product_name')}),
sold AS (SELECT c, p, count(*) AS n FROM baskets GROUP BY ALL),
companies AS (SELECT c, count(DISTINCT o) AS n FROM baskets GROUP BY ALL),
pairs AS (SELECT x.c, x.p AS a, y.p AS b, count(*) AS n FROM baskets x JOIN baskets y
  ON x.c = y.c AND x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT pairs.c AS source_company, a AS product_a, b AS product_b, pairs.n AS orders_together, sa.n AS orders_a,
  sb.n AS orders_b, pairs.n * companies.n / (sa.n * sb.n) AS lift
FROM pairs JOIN companies USING (c) JOIN sold sa ON sa.c = pairs.c AND sa.p = a JOIN sold sb ON sb.c = pairs.c AND sb.p = b"""

REVENUE_BRIDGE_SQL = _with("""SELECT source_company, category, CAST(sum(r0) AS DOUBLE) AS revenue_before,
  coalesce(CAST(sum(r0) FILTER (kept) AS DOUBLE), 0) AS kept_before,
  coalesce(CAST(sum(r0) FILTER (kept) AS DOUBLE) * sum(q1) FILTER (kept) / sum(q0) FILTER (kept), 0) AS at_new_volume,
  coalesce(sum(CAST(r0 AS DOUBLE) * q1 / q0) FILTER (kept), 0) AS at_new_mix,
  coalesce(CAST(sum(r1) FILTER (kept) AS DOUBLE), 0) AS kept_after, CAST(sum(r1) AS DOUBLE) AS revenue_after
FROM (SELECT *, q0 > 0 AND q1 > 0 AS kept FROM (
  SELECT source_company, category, product_name,
    coalesce(sum(quantity) FILTER (year(order_date) = 2023), 0) AS q0, coalesce(sum(quantity) FILTER (year(order_date) = 2024), 0) AS q1,
    coalesce(sum(line_total_inr) FILTER (year(order_date) = 2023), 0) AS r0, coalesce(sum(line_total_inr) FILTER (year(order_date) = 2024), 0) AS r1
  FROM silver WHERE product_name IS NOT NULL AND category IS NOT NULL AND line_total_inr IS NOT NULL
    AND year(order_date) IN (2023, 2024) AND month(order_date) <= 6 GROUP BY ALL))
GROUP BY ALL""")

REGIONAL_SALES_GAPS_SQL = _PREFIX + """,
regions AS (SELECT DISTINCT region FROM region_map WHERE region IS NOT NULL),
placed AS (SELECT * FROM silver WHERE product_name IS NOT NULL AND category IS NOT NULL AND region IN (FROM regions)),
products AS (SELECT source_company, product_name, category, sum(quantity) AS p FROM placed GROUP BY ALL),
sold AS (SELECT source_company, product_name, category, region, sum(quantity) AS units FROM placed GROUP BY ALL),
spread AS (SELECT category, region, sum(quantity) AS r FROM placed GROUP BY ALL),
totals AS (SELECT category, sum(quantity) AS t FROM placed GROUP BY ALL)
SELECT *, CASE WHEN expected_units > 0 THEN 100 * units / expected_units END AS sales_index FROM (
  SELECT source_company, product_name, category, region, CAST(coalesce(units, 0) AS BIGINT) AS units,
    CASE WHEN t <> 0 THEN CAST(p AS DOUBLE) * coalesce(r, 0) / t END AS expected_units
  FROM products CROSS JOIN regions LEFT JOIN sold USING (source_company, product_name, category, region)
    LEFT JOIN spread USING (category, region) JOIN totals USING (category))"""

_ARRIVED = f"""
arrived AS (SELECT DISTINCT s.*, coalesce(a.received_at, b.received_at) AS received_at FROM stacked s
  LEFT JOIN feed_a_orders a ON s.source_rank = 1 AND a.ingest_seq = s.ingest_seq
  LEFT JOIN feed_b_transactions b ON s.source_rank = 2 AND b.ingest_seq = s.ingest_seq)"""

REVENUE_RESTATEMENT_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _ARRIVED]) + f""",
received AS (SELECT received_at FROM feed_a_orders UNION ALL SELECT received_at FROM feed_b_transactions),
month_ends AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
  date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of FROM received),
known AS (SELECT as_of, order_id, order_date, CAST({_r('quantity * unit_price_inr', 2)} AS DECIMAL(18,2)) AS line_total_inr
  FROM month_ends JOIN arrived ON received_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY source_rank, ingest_seq) = 1),
months AS (SELECT as_of, {_MONTH} AS month, count({_nullify('order_id')}) AS total_orders,
  CAST(coalesce(sum(line_total_inr), 0) AS DECIMAL(28,2)) AS total_revenue_inr FROM known GROUP BY ALL)
SELECT m.as_of, m.month, m.total_orders, m.total_revenue_inr, m.total_revenue_inr - b.total_revenue_inr AS restated_inr
FROM months m LEFT JOIN months b ON b.month = m.month AND b.as_of = m.as_of - INTERVAL 1 MONTH"""

ORDER_LINE_HISTORY_SQL = "WITH " + ",".join([_CLEAN_A, _CLEAN_B, _STACKED, _ARRIVED]) + f""",
states AS (SELECT source_company, order_id, product_name, received_at, min(order_date) AS order_date, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(coalesce(sum(CAST({_r('quantity * unit_price_inr', 2)} AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS revenue_inr
  FROM arrived WHERE NOT {_missing('order_id')} AND NOT {_missing('product_name')} GROUP BY ALL),
changed AS (SELECT * FROM states WINDOW line AS (PARTITION BY source_company, order_id, product_name ORDER BY received_at)
  QUALIFY row_number() OVER line = 1 OR order_date IS DISTINCT FROM lag(order_date) OVER line OR units <> lag(units) OVER line
    OR revenue_inr <> lag(revenue_inr) OVER line)
SELECT source_company, order_id, product_name, row_number() OVER line AS version, received_at AS valid_from,
  lead(received_at) OVER line AS valid_to, order_date, units, revenue_inr
FROM changed WINDOW line AS (PARTITION BY source_company, order_id, product_name ORDER BY received_at)"""


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result the SQL states exactly."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
