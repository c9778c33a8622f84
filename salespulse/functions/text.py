"""Text-cleaning expressions for office codes, scope lists, e-mails and roster cells.

All are built-in column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_office(c: Column) -> Column:
    """Office code as compared by the portal: text with every '.0' removed, then trimmed.

    '2104.0' -> '2104', ' 2199' -> '2199'; the removal is not anchored, so '10.05' -> '105'.
    """
    return F.trim(F.replace(c.cast("string"), F.lit(".0"), F.lit("")))


def split_clean(c: Column, sep: str) -> Column:
    """Split text at ``sep``, trim each piece and drop empty pieces."""
    return F.filter(F.transform(F.split(c, F.lit(sep), -1), lambda x: F.trim(x)), lambda x: x != F.lit(""))


def empty_to_null(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def scope_list(c: Column) -> Column:
    """Stored scope value -> list of office codes.

    JSON array text gives its elements as text, in order; any other text is comma-separated
    (admin edits), pieces trimmed, blanks dropped. Null, '[]' and '' give null.
    """
    as_json = F.from_json(c, "array<string>")
    is_array = F.trim(c).startswith(F.lit("[")) & as_json.isNotNull()
    parsed = F.when(is_array, as_json).otherwise(split_clean(c, ","))
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).otherwise(empty_to_null(parsed))


def clean_email(c: Column) -> Column:
    return F.lower(F.trim(c))


def code_before_dash(c: Column) -> Column:
    """Office code of a roster cell such as '2104-KANA2' or ' 2104 ': text before the first '-',
    trimmed; empty for null or blank cells."""
    return F.coalesce(F.trim(F.substring_index(F.trim(c), "-", 1)), F.lit(""))


def whole_number_text(c: Column) -> Column:
    """A number read from a spreadsheet as a float, as integer text: 9876543210.0 -> '9876543210'."""
    return F.coalesce(c.cast("bigint").cast("string"), F.lit(""))
