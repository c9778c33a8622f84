"""Partitioned snapshot tables: write partitions as a new build, then switch readers to it.

Each write goes to a folder of its own, ``build=<id>``. Only when it is complete does a new version of the
table's list of partitions name it. So readers see the old rows or the new ones of all partitions written together,
never a part; a failed run leaves the old rows, and an empty result replaces the old one too. A partition is dropped
by leaving it out of the next version. No file is ever changed or deleted, so whoever reads an older version
finishes; :func:`replaced_builds` names the folders that a clean-up may delete.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salespulse.session import create_text, list_names, read_text, write_text


def _key(column: str, value) -> str:
    return f"{column}={quote(str(value), safe='')}"


def _versions(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def _newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the table's newest version: ``partitions`` maps each partition to its build and, if it was
    compared, the digest of its rows; ``replaced`` maps builds no longer used to the time when that began."""
    numbers = [int(n.removesuffix(".json")) for n in list_names(spark, _versions(root)) if n.endswith(".json")]
    if not numbers:
        return 0, {"partitions": {}, "replaced": {}}
    return max(numbers), json.loads(read_text(spark, f"{_versions(root)}/{max(numbers):010d}.json"))


def _switch(spark: SparkSession, root: str, written: dict[str, dict], dropped: Iterable[str] = ()) -> None:
    """Adds a version with these partitions exchanged. If another run adds one at the same time, its changes are kept."""
    while True:
        number, table = _newest(spark, root)
        before = {p["build"] for p in table["partitions"].values()}
        partitions = {k: p for k, p in table["partitions"].items() if k not in set(dropped)} | written
        gone = before - {p["build"] for p in partitions.values()}
        there = set(list_names(spark, root)) if table["replaced"] else set()
        replaced = {b: t for b, t in table["replaced"].items() if f"build={b}" in there} | dict.fromkeys(gone, time.time())
        text = json.dumps({"partitions": partitions, "replaced": replaced})
        if create_text(spark, f"{_versions(root)}/{number + 1:010d}.json", text):
            return


def _write_build(df: DataFrame, root: str, column: str) -> str:
    build = uuid.uuid4().hex
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{root.rstrip('/')}/build={build}")
    return build


def write_partitions(df: DataFrame, root: str, column: str, values: Iterable) -> None:
    """Replace the partitions ``values`` of the table at ``root`` with the rows of ``df`` that hold them.
    Rows of a partition are written together, a large partition by several tasks."""
    build = _write_build(df, root, column)
    _switch(df.sparkSession, root, {_key(column, value): {"build": build} for value in values})


def write_partition(df: DataFrame, root: str, column: str, value) -> None:
    """Replace the ``column=value`` partition of the table at ``root`` with ``df``."""
    write_partitions(df.withColumn(column, F.lit(value)), root, column, [value])


def sync_partitions(df: DataFrame, root: str, column: str) -> None:
    """Make ``df`` the content of the whole table, writing only the partitions whose rows differ from the stored ones.

    Partitions that ``df`` doesn't have are dropped, the others keep their files. Rows are compared by their number and
    two sums of hashes for each partition, so their order doesn't matter. ``column`` must not be null and takes few enough
    values to list them (days, buckets)."""
    spark = df.sparkSession
    # a null leaves a hash as it is, hence the flags that tell in which column it was
    cells = [F.col(c) for c in df.columns if c != column]
    cells += [c.isNull() for c in cells]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    rows = df.groupBy(column).agg(F.concat_ws(" ", F.count(F.lit(1)), *sums).alias("digest")).collect()
    found = {_key(column, r[0]): (r[0], r.digest) for r in rows}
    stored = _newest(spark, root)[1]["partitions"]
    changed = {k: (value, digest) for k, (value, digest) in found.items() if stored.get(k, {}).get("digest") != digest}
    dropped = stored.keys() - found.keys()
    if changed:
        build = _write_build(df.where(F.col(column).isin([value for value, _ in changed.values()])), root, column)
        _switch(spark, root, {k: {"build": build, "digest": digest} for k, (_, digest) in changed.items()}, dropped)
    elif dropped:
        _switch(spark, root, {}, dropped)


def has_partition(spark: SparkSession, root: str, column: str, value) -> bool:
    """Whether a partition was written completely, be it with no rows."""
    return _key(column, value) in _newest(spark, root)[1]["partitions"]


def read_partitions(spark: SparkSession, root: str, schema: T.StructType, column: str,
                    column_type: T.DataType, values: Iterable) -> DataFrame:
    """The current rows of the given partitions, with their data schema and a typed partition column."""
    stored = _newest(spark, root)[1]["partitions"]
    builds: dict[str, list] = {}
    for value in values:
        held = stored.get(_key(column, value))
        if held:
            builds.setdefault(held["build"], []).append(value)
    fields = [f for f in schema.fields if f.name != column] + [T.StructField(column, column_type, True)]
    if not builds:
        return spark.createDataFrame([], T.StructType(fields))
    base = root.rstrip("/")
    rows = (spark.read.schema(T.StructType([*fields, T.StructField("build", T.StringType())])).option("basePath", base)
            .parquet(*[f"{base}/build={b}" for b in builds]))
    current = F.lit(False)
    for build, held in builds.items():
        current = current | ((F.col("build") == build) & F.col(column).isin(held))
    return rows.where(current).drop("build")


def read_partition(spark: SparkSession, root: str, schema: T.StructType, column: str,
                   column_type: T.DataType, value) -> DataFrame:
    return read_partitions(spark, root, schema, column, column_type, [value])


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values, as text, of the table's current partitions."""
    prefix = f"{column}="
    return sorted(unquote(k[len(prefix):]) for k in _newest(spark, root)[1]["partitions"] if k.startswith(prefix))


def replaced_builds(spark: SparkSession, root: str, grace_seconds: float) -> list[str]:
    """Folders below ``root`` that no partition has used for ``grace_seconds``. Once the longest read of the table takes less
    time than that, they can be deleted."""
    until = time.time() - grace_seconds
    there = set(list_names(spark, root))
    found = _newest(spark, root)[1]["replaced"]
    return sorted(f"{root.rstrip('/')}/build={b}" for b, since in found.items() if since <= until and f"build={b}" in there)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the whole table at ``root`` with ``df`` as a new build, and return the stored rows."""
    path = f"{root.rstrip('/')}/build={uuid.uuid4().hex}"
    df.write.parquet(path)
    write_text(df.sparkSession, f"{root.rstrip('/')}/_current/table", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_whole_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows that :func:`replace_table` stored last."""
    path = read_text(spark, f"{root.rstrip('/')}/_current/table")
    if path is None:
        raise FileNotFoundError(f"no table was written at {root}")
    return spark.read.parquet(path)
