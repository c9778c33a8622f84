"""DuckDB SQL stating what the controls around the report and the usage sessions return, for tests of the Spark plans."""

from __future__ import annotations

from salespulse.operators.log_sql import ACTIVITY_LOG_INGEST
from salespulse.operators.report_sql import ACTIVE_REPORT_KEYS, CUSTOMER_NAME_DEDUP, EXECUTIVE_DISTINCT, TREND_CASE

BILLING_RECONCILIATION = """
WITH o AS (
    SELECT *, CASE WHEN billing_date < DATE '2023-01-01' THEN 'before floor date'
                   WHEN contains(customer_id, 'O') THEN 'one-time customer'
                   WHEN product_hierarchy1 NOT IN ('Milk', 'Curd', 'ButterMilk') THEN 'other product'
                   WHEN sales_office_id IS NULL THEN 'no office' ELSE 'counted' END AS outcome,
           row_number() OVER (PARTITION BY billing_doc, item_no) AS copy
    FROM billing_lines)
SELECT date_trunc('month', billing_date)::DATE AS month, outcome, count(*) AS lines,
       sum(sales_quantity::DECIMAL(38, 6))::DOUBLE AS quantity, count(*) FILTER (copy > 1) AS repeated_lines,
       coalesce(sum(sales_quantity::DECIMAL(38, 6)) FILTER (copy > 1), 0)::DOUBLE AS repeated_quantity
FROM o GROUP BY ALL
"""

CALENDAR_PERIODS = """
WITH d AS (
    SELECT DISTINCT billing_date AS as_of, date_trunc('month', billing_date)::DATE AS m,
           date_trunc('quarter', billing_date)::DATE AS q,
           CASE WHEN isodow(billing_date) = 7 THEN billing_date + 1 ELSE billing_date - isodow(billing_date)::INT + 1 END AS w,
           day(billing_date - 1)::INT AS n
    FROM billing_lines),
p AS (
    SELECT as_of, 'LM' AS period, (m - INTERVAL 1 MONTH)::DATE AS lo, m AS hi, NULL::INT AS days FROM d
    UNION ALL SELECT as_of, 'LYSM', (m - INTERVAL 12 MONTH)::DATE, (m - INTERVAL 11 MONTH)::DATE, NULL FROM d
    UNION ALL SELECT as_of, 'LQ', (q - INTERVAL 3 MONTH)::DATE, q, NULL FROM d
    UNION ALL SELECT as_of, 'LMTD', (m - INTERVAL 1 MONTH)::DATE, (as_of - INTERVAL 1 MONTH)::DATE, n FROM d
    UNION ALL SELECT as_of, 'MTD', m, as_of, n FROM d
    UNION ALL SELECT as_of, 'LYMTD', (m - INTERVAL 12 MONTH)::DATE, (as_of - INTERVAL 12 MONTH)::DATE, n FROM d
    UNION ALL SELECT as_of, 'LW', w - 7, w, 7 FROM d)
SELECT as_of, period, lo, hi, coalesce(days, hi - lo)::INT AS days FROM p
UNION ALL SELECT as_of, 'CW', w, as_of, nullif(as_of - w, 0)::INT FROM d
"""

MASTER_DATA_GAPS = f"""
WITH k AS ({ACTIVE_REPORT_KEYS}),
ids AS (
    SELECT 'customer' AS kind, customer_id AS id, LM, MTD FROM k
    WHERE customer_id NOT IN (SELECT customer_id FROM ({CUSTOMER_NAME_DEDUP}) WHERE customer_name IS NOT NULL)
    UNION ALL SELECT 'office', sales_office_id, LM, MTD FROM k WHERE sales_office_id NOT IN (SELECT plant FROM sales_offices)
    UNION ALL SELECT 'executive', customer_id, LM, MTD FROM k
    WHERE customer_id NOT IN (SELECT customer_id FROM ({EXECUTIVE_DISTINCT})))
SELECT kind, id, count(*) AS keys, sum(LM) AS LM, sum(MTD) AS MTD FROM ids GROUP BY ALL
"""

_KEPT_NOW = f"SELECT *, {TREND_CASE} AS trend FROM ({ACTIVE_REPORT_KEYS})"
REPORT_CHANGES = f"""
SELECT coalesce(a.sales_office_id, b.sales_office_id) AS SO, coalesce(a.customer_id, b.customer_id) AS CustomerID,
       coalesce(a.product_hierarchy1, b.product_hierarchy1) AS Product, b.trend AS previous_trend, a.trend AS Sales_Trend,
       b.MTD AS previous_MTD, a.MTD AS MTD,
       CASE WHEN b.trend IS NULL THEN 'entered' WHEN a.trend IS NULL THEN 'left'
            WHEN a.trend <> b.trend THEN 'turned' ELSE 'same' END AS change
FROM ({_KEPT_NOW}) a FULL JOIN ({_KEPT_NOW.replace('2026-12-16', '2026-12-09')}) b
  USING (sales_office_id, customer_id, product_hierarchy1)
"""

PORTAL_SESSIONS = f"""
WITH e AS (
    SELECT *, lag(action) OVER w AS before, lag(logged_at) OVER w AS before_at
    FROM ({ACTIVITY_LOG_INGEST}) WINDOW w AS (PARTITION BY email ORDER BY logged_at, id)),
s AS (
    SELECT *, sum(CASE WHEN before_at IS NULL OR action = 'Login' OR before IN ('Session End', 'Logout')
                            OR logged_at > before_at + INTERVAL 12 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY email ORDER BY logged_at, id) AS session
    FROM e)
SELECT arg_min(id, (logged_at, id)) AS first_id, email, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       epoch(max(logged_at) - min(logged_at))::BIGINT AS seconds, count(*) AS events,
       count(*) FILTER (action = 'Tab Switch') AS tab_switches,
       arg_max(action, (logged_at, id)) IN ('Session End', 'Logout') AS closed
FROM s GROUP BY email, session
"""
