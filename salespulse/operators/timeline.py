"""Per-key timeline operators that stay balanced when one key holds a large share of the rows.

Plain ``Window.partitionBy(key)`` puts all events of a key into one task. Here the time axis is cut
into buckets as long as the rule's window, so a row only ever needs its own bucket and the one
before it: rows are partitioned by (key, bucket), and the previous bucket contributes a copy of
the rows the window can reach. No row is copied more than once, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_sum(df: DataFrame, key: str, sec: str, weight: Column, window_s: int, out: str) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same key with time in [t - window_s, t]
    (both ends inclusive, rows at the same second included). Rows with a null time get 0."""
    bucket = F.floor(F.col(sec) / F.lit(window_s))
    rows = df.withColumn("_w", weight.cast("long")).withColumn("_b", bucket).withColumn("_own", F.lit(True))
    context = (rows.where(F.col("_w") != 0)
               .withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False)))
    frame = Window.partitionBy(key, "_b").orderBy(F.col(sec)).rangeBetween(-window_s, 0)
    return (
        rows.unionByName(context)
        .withColumn(out, F.when(F.col(sec).isNotNull(), F.sum("_w").over(frame)).otherwise(F.lit(0)))
        .where("_own")
        .drop("_w", "_b", "_own")
    )


def gap_sessions(df: DataFrame, key: str, sec: str, gap_s: int, out: str = "session") -> DataFrame:
    """Add ``out`` = start time of the row's session: consecutive rows of a key (by time) belong to
    one session while they are at most ``gap_s`` seconds apart. Rows with a null time get null.

    Computed per (key, bucket of ``gap_s`` seconds): the previous row is in the same bucket or in
    the one before; a session that started in an earlier bucket is carried over with a running max
    over the per-bucket summaries, which are few (one per non-empty bucket)."""
    timed = df.where(F.col(sec).isNotNull()).withColumn("_b", F.floor(F.col(sec) / F.lit(gap_s)))
    summary = timed.groupBy(key, "_b").agg(F.max(sec).alias("_bmax"))
    prev_bucket = summary.select(key, (F.col("_b") + 1).alias("_b"), F.col("_bmax").alias("_pmax"))
    in_bucket = Window.partitionBy(key, "_b").orderBy(sec)
    prev = F.coalesce(F.lag(sec).over(in_bucket), F.col("_pmax"))
    starts = (
        timed.join(prev_bucket, [key, "_b"], "left")
        .withColumn("_start", F.when(prev.isNull() | (F.col(sec) - prev > F.lit(gap_s)), F.col(sec)))
        .drop("_pmax")
    )
    # A range frame includes rows at the same second, so ties see the start whatever their order.
    running = F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    starts = starts.withColumn("_run", running)
    last_start = starts.groupBy(key, "_b").agg(F.max("_start").alias("_last"))
    carry = last_start.withColumn(
        "_carry", F.max("_last").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_last")
    sessions = (
        starts.join(carry, [key, "_b"], "left")
        .withColumn(out, F.coalesce("_run", "_carry"))
        .drop("_b", "_start", "_run", "_carry")
    )
    untimed = df.where(F.col(sec).isNull()).withColumn(out, F.lit(None).cast("long"))
    return sessions.unionByName(untimed)
