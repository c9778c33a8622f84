"""DuckDB SQL stating what the access queries return (report for as_of 2026-12-16)."""

from __future__ import annotations


def norm(expr: str) -> str:
    return f"trim(replace(CAST({expr} AS VARCHAR), '.0', ''))"


SCOPE_LIST_PARSE = """
SELECT email, scope_type,
       CASE WHEN len(lst) = 0 THEN NULL ELSE lst END AS scope_list
FROM (
    SELECT email, scope_type,
           CASE WHEN scope_value IS NULL THEN NULL
                WHEN trim(scope_value) LIKE '[%' AND json_valid(scope_value)
                     THEN from_json(scope_value, '["VARCHAR"]')
                ELSE list_filter(list_transform(string_split(scope_value, ','), lambda x: trim(x)), lambda x: x <> '')
           END AS lst
    FROM portal_users)
"""

OFFICE_CODE_NORMALISE = f"""
SELECT email, raw_code, {norm('raw_code')} AS norm_code FROM (
    SELECT email, unnest(from_json(scope_value, '["VARCHAR"]')) AS raw_code
    FROM portal_users
    WHERE scope_value IS NOT NULL AND trim(scope_value) LIKE '[%' AND json_valid(scope_value))
"""

USER_OFFICES = f"""
SELECT DISTINCT email, {norm('code')} AS office
FROM (SELECT email, unnest(scope_list) AS code FROM ({SCOPE_LIST_PARSE}))
"""

USER_OFFICE_ENTITLEMENTS = f"""
SELECT DISTINCT o.email, o.office FROM ({USER_OFFICES}) o
JOIN portal_users u ON u.email = o.email
WHERE u.is_active = 1 AND u.scope_type = 'SO'
"""

_TEXT_COLUMNS = ("State", "Region", "PLANT_NAME", "SO_Name", "SO", "CustomerID", "CustomerName", "CustomerGroup",
                 "SE_EmpID", "SE_Name", "SE_Mobile", "Product", "Sales_Trend")
_COLUMN_BY_NAME = "CASE u.scope_type " + " ".join(f"WHEN '{c}' THEN r.{c}" for c in _TEXT_COLUMNS) + " END"

def resolve(expr: str) -> str:
    """Canonical region of a raw spelling: exact name, alias, or alphabetically first 2-letter prefix."""
    raw = f"trim({expr})"
    return f"""coalesce(
        (SELECT max(region) FROM region_aliases WHERE region = {raw}),
        (SELECT max(region) FROM region_aliases WHERE alias = {raw}),
        (SELECT min(region) FROM region_aliases WHERE lower(substr(region, 1, 2)) = lower(substr({raw}, 1, 2))))"""


REGION_CANONICAL = f"""
SELECT region_name, {resolve('n.region_name')} AS region
FROM (SELECT DISTINCT region_name FROM sales_offices) n
"""

ACTIVE_USERS_LISTING = """
SELECT id, email, name, role, title, scope_type, scope_value, is_active, created_at, last_login
FROM portal_users WHERE is_active = 1 ORDER BY email
"""
