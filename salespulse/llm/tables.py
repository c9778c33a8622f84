"""Shared steps of the corpus operators: cutting lineage and reading sorted runs of rows."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.session import work_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder: later steps read them instead of
    computing them again, also after executors were lost."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint()


def in_small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """The same DataFrame, after the session's Arrow batches were limited to ``rows`` rows. Texts are long; the usual
    batches of 10,000 would take hundreds of MB in each task. The limit stays for the session."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, str(rows))
    return df


def give_back() -> None:
    """Returns memory that a task has freed to the system, as its Python worker lives on for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def typed(df: DataFrame, **types: str) -> DataFrame:
    """The named columns, cast where they have another type. Columns that need no cast stay as they are, so that
    Spark can shuffle a table once for several joins."""
    have = dict(df.dtypes)
    return df.select(*[F.col(c) if have[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in types.items()])


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of sorted batches, one table for each run of equal ``key`` values, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(begin, end - begin))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
