"""DuckDB SQL stating what the report's building blocks return, for tests of the Spark plans.

Each constant runs over views named like the input tables, with the default parameters
(as_of 2026-12-16, floor date 2023-01-01, products Milk, Curd, ButterMilk).
"""

from __future__ import annotations

def half_up(expr: str, digits: int) -> str:
    """DuckDB rounding of a double's shortest decimal form, halves away from zero (4.395 -> 4.40)."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {digits})::DOUBLE"


BASE_SALES = """
SELECT billing_date, customer_id, customer_group, sales_office_id, product_hierarchy1, sales_quantity
FROM billing_lines
WHERE billing_date >= DATE '2023-01-01' AND customer_id NOT LIKE '%O%'
  AND product_hierarchy1 IN ('Milk', 'Curd', 'ButterMilk')
"""

LATEST_CUSTOMER_GROUP = f"""
SELECT customer_id, arg_max(customer_group, (billing_date, customer_group)) AS customer_group
FROM ({BASE_SALES}) WHERE customer_group IS NOT NULL GROUP BY customer_id
"""

REPORT_KEYS = f"SELECT DISTINCT customer_id, sales_office_id, product_hierarchy1 FROM ({BASE_SALES})"

LAST_ORDER_DATE = f"""
SELECT customer_id, sales_office_id, product_hierarchy1, max(billing_date) AS last_order_date
FROM ({BASE_SALES}) GROUP BY ALL
"""

LAST_ORDER_PER_CUSTOMER = f"SELECT customer_id, max(billing_date) AS last_order_date FROM ({BASE_SALES}) GROUP BY ALL"

# Averages per key: each period summed over [lo, hi) and divided by its days.
PERIOD_AVERAGES = f"""
WITH b AS (
    SELECT DATE '2026-12-16' AS d, date_trunc('month', DATE '2026-12-16')::DATE AS ms,
           date_trunc('quarter', DATE '2026-12-16')::DATE AS qs,
           date_trunc('week', DATE '2026-12-16' + INTERVAL 1 DAY)::DATE AS ws
),
p AS (
    SELECT 'LM' AS name, (ms - INTERVAL 1 MONTH)::DATE AS lo, ms AS hi, day(last_day(d - INTERVAL 1 MONTH)) AS days FROM b
    UNION ALL SELECT 'LMTD', (ms - INTERVAL 1 MONTH)::DATE, (d - INTERVAL 1 MONTH)::DATE, day(d - INTERVAL 1 DAY) FROM b
    UNION ALL SELECT 'MTD', ms, d, day(d - INTERVAL 1 DAY) FROM b
    UNION ALL SELECT 'LYSM', (ms - INTERVAL 12 MONTH)::DATE, (ms - INTERVAL 11 MONTH)::DATE, day(last_day(d - INTERVAL 12 MONTH)) FROM b
    UNION ALL SELECT 'LYMTD', (ms - INTERVAL 12 MONTH)::DATE, (d - INTERVAL 12 MONTH)::DATE, day(d - INTERVAL 1 DAY) FROM b
    UNION ALL SELECT 'LQ', (qs - INTERVAL 3 MONTH)::DATE, qs, qs - (qs - INTERVAL 3 MONTH)::DATE FROM b
    UNION ALL SELECT 'LW', ws - 7, ws, 7 FROM b
    UNION ALL SELECT 'CW', ws, d, NULLIF(d - ws, 0) FROM b
),
base AS ({BASE_SALES}),
keys AS (SELECT DISTINCT customer_id, sales_office_id, product_hierarchy1 FROM base WHERE sales_office_id IS NOT NULL),
sums AS (
    SELECT customer_id, sales_office_id, product_hierarchy1, p.name, sum(CAST(round(sales_quantity * 1000000) AS BIGINT)) / (any_value(p.days) * 1000000.0) AS v
    FROM base JOIN p ON billing_date >= p.lo AND billing_date < p.hi
    WHERE sales_office_id IS NOT NULL GROUP BY ALL
)
SELECT k.customer_id, k.sales_office_id, k.product_hierarchy1,
       coalesce(max(v) FILTER (WHERE name = 'LYSM'), 0) AS LYSM, coalesce(max(v) FILTER (WHERE name = 'LYMTD'), 0) AS LYMTD,
       coalesce(max(v) FILTER (WHERE name = 'LQ'), 0) AS LQ, coalesce(max(v) FILTER (WHERE name = 'LM'), 0) AS LM,
       coalesce(max(v) FILTER (WHERE name = 'LMTD'), 0) AS LMTD, coalesce(max(v) FILTER (WHERE name = 'MTD'), 0) AS MTD,
       coalesce(max(v) FILTER (WHERE name = 'LW'), 0) AS LW, coalesce(max(v) FILTER (WHERE name = 'CW'), 0) AS CW
FROM keys k LEFT JOIN sums s USING (customer_id, sales_office_id, product_hierarchy1)
GROUP BY ALL
"""

PERIOD_DIFFERENCES = f"""
SELECT customer_id, sales_office_id, product_hierarchy1,
       {half_up('LM - LYSM', 2)} AS YoY_Abs_LPD_Diff, {half_up('MTD - LMTD', 2)} AS MTD_vs_LMTD_Abs_LPD_Diff,
       {half_up('MTD - LYMTD', 2)} AS MTD_vs_LYMTD_Abs_LPD_Diff
FROM ({PERIOD_AVERAGES})
"""

GROWTH_RATIOS = f"""
SELECT customer_id, sales_office_id, product_hierarchy1,
       {half_up('(LM - LYSM) / nullif(LYSM, 0)', 4)} AS YoY_Growth_Percentage,
       {half_up('(MTD - LMTD) / nullif(LMTD, 0)', 4)} AS MTD_vs_LMTD_Growth_Percentage,
       {half_up('(MTD - LYMTD) / nullif(LYMTD, 0)', 4)} AS MTD_vs_LYMTD_Growth_Percentage
FROM ({PERIOD_AVERAGES})
"""

TREND_CASE = """CASE WHEN LYMTD = 0 AND MTD > 0 THEN 'New Customer' WHEN MTD = 0 AND LYMTD > 0 THEN 'Decline'
            WHEN MTD > LYMTD THEN 'Growth' WHEN MTD < LYMTD THEN 'Decline' ELSE 'Stagnant' END"""

SALES_TREND_LABEL = f"""
SELECT customer_id, sales_office_id, product_hierarchy1, {TREND_CASE} AS Sales_Trend FROM ({PERIOD_AVERAGES})
"""

ACTIVE_REPORT_KEYS = f"""
SELECT customer_id, sales_office_id, product_hierarchy1, LM, MTD, LYMTD, LYSM FROM ({PERIOD_AVERAGES})
WHERE LM > 0.0001 OR MTD > 0.0001 OR LYMTD > 0.0001 OR LYSM > 0.0001
"""

CUSTOMER_NAME_DEDUP = "SELECT customer_id, max(customer_name) AS customer_name FROM customer_master GROUP BY customer_id"

OFFICE_DEDUP = """
SELECT plant, state, region_name, plant_name, short_name FROM (
    SELECT *, row_number() OVER (PARTITION BY plant ORDER BY plant_name DESC NULLS LAST, state DESC NULLS LAST,
                                 region_name DESC NULLS LAST, short_name DESC NULLS LAST) AS rn
    FROM sales_offices) WHERE rn = 1
"""

EXECUTIVE_DISTINCT = """
SELECT DISTINCT customer_id, employee_id, employee_name, employee_mobile FROM se_assignments
WHERE division IS NOT NULL AND division <> 4
"""

EXECUTIVE_FIRST = """
SELECT customer_id, employee_id, employee_name, employee_mobile FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY employee_id ASC NULLS FIRST,
                                 employee_name ASC NULLS FIRST, employee_mobile ASC NULLS FIRST) AS rn
    FROM se_assignments WHERE division IS NOT NULL AND division <> 4) WHERE rn = 1
"""

KEPT_WITH_TREND = f"SELECT *, {TREND_CASE} AS Sales_Trend FROM ({ACTIVE_REPORT_KEYS.replace('LM, MTD, LYMTD, LYSM', 'LM, LMTD, MTD, LYMTD, LYSM')})"

REPORT_GEOGRAPHY_ROLLUP = f"""
SELECT *, {TREND_CASE} AS Sales_Trend FROM (
    SELECT o.state AS State, o.region_name AS Region, k.sales_office_id AS SO, k.product_hierarchy1 AS Product,
           count(DISTINCT k.customer_id) AS customers, sum(LM) AS LM, sum(LMTD) AS LMTD, sum(MTD) AS MTD,
           sum(LYMTD) AS LYMTD, sum(LYSM) AS LYSM
    FROM ({KEPT_WITH_TREND}) k LEFT JOIN ({OFFICE_DEDUP}) o ON o.plant = k.sales_office_id
    GROUP BY ALL)
"""

REPORT_EXECUTIVE_ROLLUP = f"""
SELECT e.employee_id AS SE_EmpID, e.employee_name AS SE_Name, count(DISTINCT k.customer_id) AS customers,
       count(*) AS keys, sum(LM) AS LM, sum(MTD) AS MTD, sum(LYMTD) AS LYMTD,
       count(*) FILTER (WHERE Sales_Trend = 'Growth') AS growth_keys,
       count(*) FILTER (WHERE Sales_Trend = 'Decline') AS decline_keys,
       count(*) FILTER (WHERE Sales_Trend = 'New Customer') AS new_keys,
       count(*) FILTER (WHERE Sales_Trend = 'Stagnant') AS stagnant_keys
FROM ({KEPT_WITH_TREND}) k
JOIN (SELECT DISTINCT customer_id, employee_id, employee_name FROM ({EXECUTIVE_DISTINCT})) e USING (customer_id)
GROUP BY ALL
"""

REPORT_CUSTOMER_ROLLUP = f"""
SELECT k.customer_id AS CustomerID, c.customer_name AS CustomerName, count(DISTINCT product_hierarchy1) AS products,
       count(DISTINCT sales_office_id) AS offices, sum(LM) AS LM, sum(MTD) AS MTD, sum(LYMTD) AS LYMTD,
       sum(LYSM) AS LYSM, {half_up('sum(MTD) - sum(LYMTD)', 2)} AS MTD_vs_LYMTD_Abs_LPD_Diff
FROM ({ACTIVE_REPORT_KEYS}) k LEFT JOIN ({CUSTOMER_NAME_DEDUP}) c USING (customer_id)
GROUP BY ALL
"""

TREND_MIX_BY_REGION = f"""
SELECT Region, Product, Sales_Trend, keys, keys / sum(keys) OVER (PARTITION BY Region, Product) AS share FROM (
    SELECT o.region_name AS Region, k.product_hierarchy1 AS Product, k.Sales_Trend, count(*) AS keys
    FROM ({KEPT_WITH_TREND}) k LEFT JOIN ({OFFICE_DEDUP}) o ON o.plant = k.sales_office_id
    GROUP BY ALL)
"""
