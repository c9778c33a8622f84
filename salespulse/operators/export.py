"""Export documents of the report: each active user's titles, times and visible data rows.

The data rows are stored once per *part*, a part being the rows of one sales office, or those with one value in a column
that some user's scope names. A user's document lists its parts, so that wide scopes don't copy the report per user.
Nothing is left out: every data row holds all titled values in their order, nulls included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salespulse.functions.text import norm_office, scope_list
from salespulse.operators.access import SCOPE_ALL, SCOPE_OFFICES
from salespulse.operators.report import REPORT_COLUMNS

PART_SCHEMA = "kind string, key string, data array<string>"
DOCUMENT_SCHEMA = ("email string, titles array<string>, total_rows long, last_updated string, next_refresh string, "
                   "parts array<struct<kind: string, key: string>>")


def report_parts(report: DataFrame, column_scopes: list[str]) -> DataFrame:
    """Data rows of the report per part: (kind, key, data). Kind ``SO`` holds every report row, by normalised office;
    each name in ``column_scopes`` adds the rows by that column's trimmed text."""
    keys = [(SCOPE_OFFICES, norm_office(F.col("SO")))] + [(c, F.trim(F.col(c).cast("string"))) for c in column_scopes]
    data = F.array(*[F.col(c).cast("string") for c in REPORT_COLUMNS])
    parts = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys]))
    return report.select(parts, data.alias("data")).where((F.col("kind") == SCOPE_OFFICES) | F.col("key").isNotNull())


def documents(users: DataFrame, total_rows: int, last_updated: str, next_refresh: str) -> DataFrame:
    """One document per active user. A part of kind ``ALL`` stands for all parts of kind ``SO``; a user who may see
    nothing has no parts."""
    def part(kind: Column, key: Column) -> Column:
        return F.struct(kind.alias("kind"), key.alias("key"))

    scope = F.col("scope_type")
    offices = F.array_distinct(F.transform(scope_list(F.col("scope_value")), lambda c: part(F.lit(SCOPE_OFFICES), norm_office(c))))
    parts = (F.when(scope.isNull() | scope.isin(SCOPE_ALL, ""), F.array(part(F.lit(SCOPE_ALL), F.lit(""))))
             .when(scope == SCOPE_OFFICES, offices)
             .when(F.col("scope_value").isNotNull(), F.array(part(scope, F.trim("scope_value")))))
    return users.where(F.col("is_active") == 1).select(
        "email", F.array(*[F.lit(c) for c in REPORT_COLUMNS]).alias("titles"), F.lit(total_rows).cast("long").alias("total_rows"),
        F.lit(last_updated).alias("last_updated"), F.lit(next_refresh).alias("next_refresh"),
        F.coalesce(parts, F.array().cast("array<struct<kind: string, key: string>>")).alias("parts"))


def data_of(document: Row, parts: DataFrame) -> DataFrame:
    """The data rows that one document shows."""
    if any(p.kind == SCOPE_ALL for p in document.parts):
        return parts.where(F.col("kind") == SCOPE_OFFICES).select("data")
    keys = [p.key for p in document.parts]
    kind = document.parts[0].kind if keys else None  # a user has one scope type
    return parts.where((F.col("kind") == F.lit(kind)) & F.col("key").isin(keys)).select("data")


def document_summary(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """What each document holds per sales office. The parts are summed per office first, so users are joined with a row
    per part and office, never with data rows."""
    def value(name: str) -> Column:
        return F.element_at("data", REPORT_COLUMNS.index(name) + 1)

    sums = (F.sum("part_rows").alias("part_rows"), F.sum("cells").alias("cells"), F.sum("MTD").alias("MTD"), F.sum("LYMTD").alias("LYMTD"))
    per_part = parts.select(
        "kind", "key", value("SO").alias("SO"), F.lit(1).alias("part_rows"), F.size("data").alias("cells"),
        value("MTD").cast("double").alias("MTD"), value("LYMTD").cast("double").alias("LYMTD")).groupBy("kind", "key", "SO").agg(*sums)
    whole = (per_part.where(F.col("kind") == SCOPE_OFFICES).groupBy("SO").agg(*sums)
             .withColumns({"kind": F.lit(SCOPE_ALL), "key": F.lit("")}))
    held = (docs.select("email", F.explode("parts").alias("p")).select("email", "p.kind", "p.key")
            .join(per_part.unionByName(whole), ["kind", "key"]).groupBy("email", "SO").agg(*sums))
    return docs.drop("parts").join(held, "email", "left").select(
        "email", "SO", "titles", "total_rows",
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("part_rows", "long"), ("cells", "long"), ("MTD", "double"), ("LYMTD", "double"))],
        "last_updated", "next_refresh")
