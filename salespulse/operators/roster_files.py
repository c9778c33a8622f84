"""Branch-manager lists that arrive as whole comma-separated files, cut into records.

Cells go by position, as headers are spelled in several ways. A quoted cell may hold commas, line breaks, and quotes written
twice. Records with too few cells are set aside with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.sources.tables import SCHEMAS

#: The roster table of each file layout; its columns after ``row_no`` are the cells of a record.
LAYOUTS = {"bm": "roster_bm", "so": "roster_so"}
OFFICE, EMAIL, NAME = 1, 5, {"bm": 2, "so": 4}

RECORD = r'(?:[^"\n]++|"[^"]*+"|")++'
CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def records(files: DataFrame) -> DataFrame:
    """``file_id, layout, record_no, text, cells, broken`` for each record after the header of ``files(file_id, layout, body)``.
    Empty lines are no records, and files of unknown layouts are left out. Empty cells are null."""
    lines = F.transform(F.regexp_extract_all("body", F.lit(RECORD), F.lit(0)), lambda line: F.regexp_replace(line, r"\r\z", ""))
    rows = files.where(F.col("layout").isin(*LAYOUTS)).select(
        "file_id", "layout", F.posexplode(F.filter(lines, lambda line: line != "")).alias("record_no", "text"))
    cells = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(CELL), F.lit(1)), _plain)
    needed = F.when(F.col("layout") == "bm", len(_cells("bm"))).otherwise(len(_cells("so")))
    return rows.where("record_no > 0").withColumn("cells", cells).withColumn("broken", F.size("cells") < needed)


def _plain(cell: Column) -> Column:
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(cell.startswith('"'), inner).otherwise(cell), F.lit(""))


def _cells(layout: str) -> list[T.StructField]:
    return SCHEMAS[LAYOUTS[layout]].fields[1:]


def overview(rows: DataFrame) -> DataFrame:
    """Each record's office, manager name and e-mail as written; null for broken records."""
    def cell(place: int) -> Column:
        return F.when(~F.col("broken"), F.get("cells", F.lit(place)))

    name = F.when(F.col("layout") == "bm", cell(NAME["bm"])).otherwise(cell(NAME["so"]))
    return rows.select("file_id", "record_no", cell(OFFICE).alias("office"), name.alias("name"), cell(EMAIL).alias("email"), "broken")


def roster_rows(rows: DataFrame, layout: str) -> DataFrame:
    """The good records of a layout with all columns of its roster table, ``file_id`` and ``record_no``. Numbers that can't be
    read are null."""
    good = rows.where(~F.col("broken") & (F.col("layout") == layout))
    return good.select("file_id", "record_no", *[F.get("cells", F.lit(i)).try_cast(field.dataType).alias(field.name) for i, field in enumerate(_cells(layout))])


def quarantine(rows: DataFrame) -> DataFrame:
    return rows.where("broken").select("file_id", "layout", "record_no", "text")
