"""DuckDB SQL stating what the log queries return, with their default parameters."""

from __future__ import annotations


def parsed(col: str) -> str:
    return f"try_strptime({col}, '%Y-%m-%d %H:%M:%S')"


LOCKOUT_AS_OF = f"""
SELECT email, count(*) AS failures, count(*) >= 5 AS locked FROM login_attempts
WHERE success = 0 AND {parsed('attempted_at')} BETWEEN TIMESTAMP '2026-06-15 11:45:00' AND TIMESTAMP '2026-06-15 12:00:00'
GROUP BY email
"""

LOCKOUT_ROLLING = f"""
SELECT id, email, ts AS attempted_at, failures, failures >= 5 AS locked FROM (
    SELECT id, email, ts,
           CASE WHEN ts IS NULL THEN 0 ELSE sum(CASE WHEN success = 0 THEN 1 ELSE 0 END) OVER (
               PARTITION BY email ORDER BY epoch(ts) RANGE BETWEEN 900 PRECEDING AND CURRENT ROW) END AS failures
    FROM (SELECT *, {parsed('attempted_at')} AS ts FROM login_attempts))
"""

LOGIN_LOCKOUT_SLIDING_APPROX = f"""
SELECT email, window_start, count(*) AS failures, count(*) >= 5 AS flagged FROM (
    SELECT email, date_trunc('minute', ts) - to_minutes(k) AS window_start
    FROM (SELECT email, {parsed('attempted_at')} AS ts FROM login_attempts WHERE success = 0) f, range(15) r(k)
    WHERE ts IS NOT NULL)
GROUP BY ALL
"""

TOKENS = f"SELECT *, {parsed('created_at')} AS c, {parsed('expires_at')} AS e FROM reset_tokens"

RESET_TOKEN_VALIDITY_AT = f"""
WITH t AS (SELECT * FROM ({TOKENS}) WHERE c <= TIMESTAMP '2026-10-01 12:00:00'),
newest AS (SELECT email, id FROM (
    SELECT email, id, row_number() OVER (PARTITION BY email ORDER BY c DESC, id DESC) AS rn FROM t) WHERE rn = 1)
SELECT token, email, e AS expires_at FROM t JOIN newest USING (email, id)
WHERE used = 0 AND e >= TIMESTAMP '2026-10-01 12:00:00'
"""

LATEST_ACTIVE_TOKEN = f"""
SELECT email, token, c AS created_at, used,
       unused - CASE WHEN used = 0 THEN 1 ELSE 0 END AS older_unused FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY c DESC NULLS LAST, id DESC) AS rn,
           count(*) FILTER (WHERE used = 0) OVER (PARTITION BY email) AS unused
    FROM ({TOKENS}))
WHERE rn = 1
"""

RESET_TOKENS_TTL_PRUNE = f"""
SELECT id, email, token, expires_at, used, created_at FROM reset_tokens
WHERE {parsed('expires_at')} >= TIMESTAMP '2026-12-31 00:00:00'
"""

LOGIN_ATTEMPTS_RETENTION = f"""
SELECT id, email, ip_address, attempted_at, success FROM login_attempts
WHERE {parsed('attempted_at')} >= TIMESTAMP '2026-12-02 00:00:00'
"""

DISTINCT_LOG = "SELECT DISTINCT * FROM activity_log"

ACTIVITY_LOG_INGEST = f"""
SELECT id, ts AS logged_at, lower(trim(email)) AS email, coalesce(role, '') AS role,
       coalesce(action, '') AS action, coalesce(details, '') AS details
FROM (SELECT *, {parsed('logged_at')} AS ts FROM ({DISTINCT_LOG})) WHERE ts IS NOT NULL
"""

ACTIVITY_LOG_RETENTION = f"SELECT id, logged_at, email, role, action, details FROM ({DISTINCT_LOG}) ORDER BY id DESC LIMIT 10000"

ACTIVITY_LOG_LATEST = ACTIVITY_LOG_RETENTION

BUSINESS_DAY_BUCKET = f"""
SELECT id, ts, CAST(ts - INTERVAL 9 HOUR AS DATE) AS business_day,
       CAST(ts - INTERVAL 9 HOUR AS DATE) + INTERVAL 9 HOUR AS window_start
FROM (SELECT id, {parsed('logged_at')} AS ts FROM ({DISTINCT_LOG}))
"""

USAGE_BY_BUSINESS_DAY = f"""
SELECT CAST({parsed('logged_at')} - INTERVAL 9 HOUR AS DATE) AS business_day, action, count(*) AS events,
       count(DISTINCT lower(trim(email))) AS users
FROM ({DISTINCT_LOG}) WHERE {parsed('logged_at')} IS NOT NULL GROUP BY ALL
"""

TAB_USAGE_BY_ROLE = f"""
SELECT role, trim(details) AS tab, count(*) AS switches, count(DISTINCT lower(trim(email))) AS users
FROM ({DISTINCT_LOG}) WHERE action = 'Tab Switch' GROUP BY ALL
"""

# Daily aggregate after all loaded lines: copies of a line count once, quantities summed exactly.
DAILY_SALES_AGGREGATE = """
SELECT billing_date, customer_id, sales_office_id, product_hierarchy1,
       sum(CAST(round(sales_quantity * 1000000) AS BIGINT)) / 1000000.0 AS quantity, count(*) AS line_count
FROM (SELECT DISTINCT ON (billing_doc, item_no) * FROM billing_lines)
GROUP BY ALL
"""
