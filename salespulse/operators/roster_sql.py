"""DuckDB SQL stating what the roster queries return."""

from __future__ import annotations

from salespulse.operators.access_sql import SCOPE_LIST_PARSE


def _pieces(col: str) -> str:
    return f"list_filter(list_transform(string_split({col}, '&'), lambda x: trim(x)), lambda x: x <> '')"


ROSTER_BM_CLEAN = f"""
SELECT row_no,
       coalesce(trim(split_part(trim(sales_office), '-', 1)), '') AS office,
       coalesce(list_transform({_pieces('bm')}, lambda x: CASE WHEN upper(x) = 'NIL' THEN ''
                ELSE trim(regexp_replace(x, '\\s*-\\s*\\d+\\s*$', '')) END), CAST([] AS VARCHAR[])) AS bm_clean,
       coalesce(list_transform({_pieces('bm_email')}, lambda x: lower(x)), CAST([] AS VARCHAR[])) AS emails,
       coalesce(CAST(CAST(trunc(bm_mobile) AS BIGINT) AS VARCHAR), '') AS mobile
FROM roster_bm
"""

ROSTER_PAIRS = f"""
SELECT row_no, CAST(p - 1 AS INTEGER) AS pos, office, emails[p] AS email,
       coalesce(bm_clean[p], bm_clean[1], '') AS name, mobile
FROM (SELECT *, generate_subscripts(emails, 1) AS p FROM ({ROSTER_BM_CLEAN}) WHERE office <> '')
"""

ROSTER_REJECTS = f"""
SELECT row_no, CAST(NULL AS INTEGER) AS pos, 'no office' AS reason FROM ({ROSTER_BM_CLEAN}) WHERE office = ''
UNION ALL
SELECT row_no, pos, CASE WHEN email = '' THEN 'no email' ELSE 'no name' END AS reason
FROM ({ROSTER_PAIRS}) WHERE email = '' OR name = ''
"""

ROSTER_BM_IMPORT = f"""
SELECT a.row_no, a.email, a.name, a.office,
       CASE WHEN a.rn > 1 THEN 'skip' WHEN u.email IS NULL THEN 'insert'
            WHEN u.is_active = 1 THEN 'skip' ELSE 'reactivate' END AS action
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_no, pos) AS rn
      FROM ({ROSTER_PAIRS}) WHERE email <> '' AND name <> '') a
LEFT JOIN portal_users u ON u.email = a.email
"""

SO_CLEAN = """
SELECT row_no, email, name, office, so,
       CASE WHEN email IS NULL OR NOT contains(email, '@') THEN 'no email'
            WHEN name IS NULL OR name = '' OR lower(name) IN ('vacant', 'nil', 'none', 'n/a') THEN 'no name'
            WHEN office IS NULL THEN 'no office' END AS reason
FROM (SELECT row_no, lower(trim(email)) AS email, trim(bm_name) AS name, so,
             CASE WHEN so_code IS NOT NULL THEN CAST(CAST(trunc(so_code) AS BIGINT) AS VARCHAR) END AS office
      FROM roster_so)
"""

ROSTER_SO_MERGE = f"""
WITH v AS (SELECT * FROM ({SO_CLEAN}) WHERE reason IS NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_no) AS rn FROM v) WHERE rn = 1),
o AS (SELECT email, list(office ORDER BY first_row) AS offices
      FROM (SELECT email, office, min(row_no) AS first_row FROM v GROUP BY ALL) GROUP BY email)
SELECT f.email, f.name, o.offices,
       'Branch Manager – ' || CASE WHEN f.so IS NULL OR f.so = '' THEN f.office ELSE f.so END AS title
FROM f JOIN o USING (email)
"""

ROSTER_CHANGES = f"""
SELECT m.email, u.name <> m.name AS name_changed,
       list_sort(coalesce(s.scope_list, CAST([] AS VARCHAR[]))) <> list_sort(m.offices) AS offices_changed,
       coalesce(u.title, '') <> m.title AS title_changed,
       NOT (u.name <> m.name OR list_sort(coalesce(s.scope_list, CAST([] AS VARCHAR[]))) <> list_sort(m.offices)
            OR coalesce(u.title, '') <> m.title) AS unchanged
FROM ({ROSTER_SO_MERGE}) m
JOIN portal_users u ON u.email = m.email AND u.is_active = 1
JOIN ({SCOPE_LIST_PARSE}) s ON s.email = u.email
"""

ROSTER_SO_SYNC = f"""
SELECT m.email, m.name, m.offices, m.title,
       CASE WHEN u.email IS NULL THEN 'insert' WHEN u.is_active = 1 THEN 'update' ELSE 'reactivate' END AS action
FROM ({ROSTER_SO_MERGE}) m LEFT JOIN portal_users u ON u.email = m.email
"""

ROSTER_OUTCOME_COUNTS = f"""
SELECT 'bm' AS layout, action, count(*) AS n FROM (
    SELECT action FROM ({ROSTER_BM_IMPORT}) UNION ALL SELECT reason FROM ({ROSTER_REJECTS})) GROUP BY ALL
UNION ALL
SELECT 'so', action, count(*) FROM (
    SELECT action FROM ({ROSTER_SO_SYNC}) UNION ALL SELECT 'rejected' FROM ({SO_CLEAN}) WHERE reason IS NOT NULL)
GROUP BY ALL
"""
