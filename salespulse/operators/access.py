"""Row-level access to the report: scope lists, office entitlements, scoping and region resolution.

A user's scope is ``scope_type`` plus ``scope_value``: ``ALL`` (or nothing) sees every report row;
``SO`` sees the rows of a list of sales offices; any other type names a report column that must
equal the value. Office codes are compared after :func:`~salespulse.functions.text.norm_office`.
Unknown columns and missing values fail closed (no rows).

The all-users operators never pair users with report rows: the report is first reduced to counts
per office (or per column value), and users are joined to those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.functions.text import norm_office, scope_list
from salespulse.operators.joins import broadcast_if_small

SCOPE_ALL, SCOPE_OFFICES = "ALL", "SO"
WIDE_ROLES = ("Superadmin", "CXO")
# Bound on the size of a region or alias list that may be broadcast or inlined.
REGION_LIST_ROWS = 10_000


def _sees_all(scope_type: Column) -> Column:
    return scope_type.isNull() | (scope_type == F.lit(SCOPE_ALL)) | (scope_type == F.lit(""))


def scope_lists(users: DataFrame) -> DataFrame:
    """email, scope_type and the parsed scope list of every user."""
    return users.select("email", "scope_type", scope_list(F.col("scope_value")).alias("scope_list"))


def office_codes(users: DataFrame) -> DataFrame:
    """Every office code of every JSON-array scope value, raw and normalised (repeats kept)."""
    arr = F.from_json(F.col("scope_value"), "array<string>")
    return (
        users.where(F.trim("scope_value").startswith("[") & arr.isNotNull())
        .select("email", F.explode(arr).alias("raw_code"))
        .select("email", "raw_code", norm_office(F.col("raw_code")).alias("norm_code"))
    )


def user_offices(users: DataFrame) -> DataFrame:
    """(email, office) for every user and normalised code of their scope list, whatever the type."""
    return (
        users.select("email", F.explode(scope_list(F.col("scope_value"))).alias("code"))
        .select("email", norm_office(F.col("code")).alias("office"))
        .distinct()
    )


def office_entitlements(users: DataFrame) -> DataFrame:
    """(email, office) of active, office-scoped users: one row per permitted normalised office."""
    scoped = users.where((F.col("is_active") == 1) & (F.col("scope_type") == F.lit(SCOPE_OFFICES)))
    return user_offices(scoped)


def scope_filter(report: DataFrame, scope_type: str | None, scope_value) -> DataFrame:
    """Report rows visible under one scope. ``scope_value`` is a list of office codes for ``SO``
    and a single text value for a column scope."""
    if scope_type in (None, "", SCOPE_ALL):
        return report
    if scope_type == SCOPE_OFFICES:
        codes = sorted({c.replace(".0", "").strip(" ") for c in (scope_value or []) if c is not None})
        if not codes:
            return report.limit(0)
        return report.where(norm_office(F.col("SO")).isin(*codes))
    return filter_by_column(report, scope_type, scope_value)


def filter_by_column(report: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column``, as trimmed text, equals the trimmed value; case matters. A null value
    or a column not in the report gives no rows."""
    if value is None or column not in report.columns:
        return report.limit(0)
    return report.where(F.trim(F.col(column).cast("string")) == F.lit(str(value).strip(" ")))


def scope_of_user(spark: SparkSession, users: DataFrame, email: str):
    """(scope_type, parsed scope value) of one user, read on the driver; None if unknown."""
    row = users.where(F.col("email") == F.lit(email)).select(
        "scope_type", "scope_value", scope_list(F.col("scope_value")).alias("scope_list")).first()
    if row is None:
        return None
    if row["scope_type"] == SCOPE_OFFICES:
        return row["scope_type"], list(row["scope_list"] or [])
    return row["scope_type"], row["scope_value"]


def scoped_report_for(spark: SparkSession, report: DataFrame, users: DataFrame, email: str) -> DataFrame:
    """Report rows one user may see; an unknown user sees nothing."""
    scope = scope_of_user(spark, users, email)
    if scope is None:
        return report.limit(0)
    return scope_filter(report, *scope)


def _report_facets(report: DataFrame, columns: list[str]) -> DataFrame:
    """Report reduced to (kind, key) -> rows, volume: kind 'SO' keyed by normalised office, and one
    kind per named column keyed by its trimmed text. Rows with a null key are dropped except for
    the office facet, which therefore also carries the report total."""
    facets = [F.struct(F.lit(SCOPE_OFFICES).alias("kind"), norm_office(F.col("SO")).alias("key"))]
    facets += [F.struct(F.lit(c).alias("kind"), F.trim(F.col(c).cast("string")).alias("key")) for c in columns]
    return (
        report.select(F.explode(F.array(*facets)).alias("f"), F.col("MTD"))
        .where((F.col("f.kind") == F.lit(SCOPE_OFFICES)) | F.col("f.key").isNotNull())
        .groupBy("f.kind", "f.key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("MTD").alias("volume"))
    )


def scope_visibility(report: DataFrame, users: DataFrame) -> DataFrame:
    """For every active user: total report rows, rows the user may see, and their MTD volume."""
    active = users.where(F.col("is_active") == 1)
    column_scopes = [
        r["scope_type"] for r in active.where(F.col("scope_type").isin(*report.columns)).select("scope_type").distinct().collect()
        if r["scope_type"] not in ("", SCOPE_ALL, SCOPE_OFFICES)
    ]
    facets = _report_facets(report, column_scopes).cache()
    totals = facets.where(F.col("kind") == F.lit(SCOPE_OFFICES)).agg(
        F.sum("n").alias("n"), F.sum("volume").alias("v")).first()
    total_rows, total_volume = int(totals["n"] or 0), float(totals["v"] or 0.0)

    office = facets.where(F.col("kind") == F.lit(SCOPE_OFFICES)).select(F.col("key").alias("office"), "n", "volume")
    by_office = (
        office_entitlements(active).join(office, "office")
        .groupBy("email").agg(F.sum("n").alias("n_so"), F.sum("volume").alias("v_so"))
    )
    column_users = active.where(~_sees_all(F.col("scope_type")) & (F.col("scope_type") != F.lit(SCOPE_OFFICES)))
    by_column = (
        column_users.join(
            facets, (F.col("kind") == F.col("scope_type")) & (F.col("key") == F.trim(F.col("scope_value"))))
        .groupBy("email").agg(F.sum("n").alias("n_col"), F.sum("volume").alias("v_col"))
    )
    t = F.col("scope_type")
    visible = (F.when(_sees_all(t), F.lit(total_rows))
               .when(t == F.lit(SCOPE_OFFICES), F.coalesce("n_so", F.lit(0)))
               .otherwise(F.coalesce("n_col", F.lit(0))))
    volume = (F.when(_sees_all(t), F.lit(total_volume))
              .when(t == F.lit(SCOPE_OFFICES), F.coalesce("v_so", F.lit(0.0)))
              .otherwise(F.coalesce("v_col", F.lit(0.0))))
    return (
        active.select("email", "scope_type")
        .join(by_office, "email", "left").join(by_column, "email", "left")
        .select("email", "scope_type", F.lit(total_rows).cast("long").alias("total_rows"),
                visible.cast("long").alias("visible_rows"), volume.cast("double").alias("visible_volume"))
    )


def canonical_regions(aliases: DataFrame) -> DataFrame:
    return aliases.select("region").distinct()


def resolve_region(raw: Column, aliases: DataFrame, table: DataFrame, out: str = "region") -> DataFrame:
    """Add column ``out``: the canonical region of ``raw`` (trimmed): exact canonical name, else an
    alias, else the alphabetically first canonical region sharing its first two letters (any case)."""
    canon = broadcast_if_small(canonical_regions(aliases), REGION_LIST_ROWS)
    alias = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("region").alias("_via_alias")),
                               REGION_LIST_ROWS)
    prefix = broadcast_if_small(
        canonical_regions(aliases).groupBy(F.lower(F.substring("region", 1, 2)).alias("_prefix"))
        .agg(F.min("region").alias("_via_prefix")), REGION_LIST_ROWS)
    with_raw = table.withColumn("_raw", F.trim(raw))
    return (
        with_raw.join(canon.select(F.col("region").alias("_exact")), F.col("_raw") == F.col("_exact"), "left")
        .join(alias, F.col("_raw") == F.col("_alias"), "left")
        .join(prefix, F.lower(F.substring("_raw", 1, 2)) == F.col("_prefix"), "left")
        .withColumn(out, F.coalesce("_exact", "_via_alias", "_via_prefix"))
        .drop("_raw", "_exact", "_alias", "_via_alias", "_prefix", "_via_prefix")
    )


def region_canonical(offices: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical region of every distinct raw region spelling of the plant master."""
    names = offices.select("region_name").distinct()
    return resolve_region(F.col("region_name"), aliases, names).select("region_name", "region")


def user_regions(report: DataFrame, users: DataFrame, aliases: DataFrame) -> DataFrame:
    """Regional dashboard per active user: every canonical region for wide roles; otherwise the
    resolved region of the first report row (lowest MTD vs LYMTD difference) in the user's offices
    whose region resolves, or null."""
    active = users.where(F.col("is_active") == 1)
    regions = canonical_regions(aliases).withColumn("_wide", F.lit(True))
    wide = active.withColumn("_wide", F.col("role").isin(*WIDE_ROLES)).join(regions, "_wide").select("email", "region")
    rows = resolve_region(F.col("Region"), aliases,
                          report.select(norm_office(F.col("SO")).alias("office"), "Region", "MTD_vs_LYMTD_Abs_LPD_Diff"),
                          out="resolved")
    first_per_office = (
        rows.where(F.col("resolved").isNotNull())
        .groupBy("office")
        .agg(F.min(F.struct(F.col("MTD_vs_LYMTD_Abs_LPD_Diff").alias("d"), F.col("resolved").alias("r")))
             .alias("first"))
    )
    others = active.where(~F.col("role").isin(*WIDE_ROLES) | F.col("role").isNull()).select("email")
    per_user = (
        user_offices(active).join(first_per_office, "office")
        .groupBy("email").agg(F.min("first").getField("r").alias("region"))
    )
    return wide.unionByName(others.join(per_user, "email", "left").select("email", "region"))
