"""Tables whose partitions are kept, exchanged or dropped from one version to the next."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from salespulse.plans import log_jobs
from salespulse.plans.snapshots import (partition_values, read_partitions, replaced_builds, sync_partitions, write_partition,
                                        write_partitions)
from salespulse.session import create_text, read_text
from tests.helpers import as_multiset


def files_by(rows, column):
    found = rows.select(column, F.input_file_name().alias("file")).distinct().collect()
    return {value: {r.file for r in found if r[0] == value} for value in {r[0] for r in found}}


def test_only_changed_partitions_are_written(spark, tmp_path):
    root, schema = str(tmp_path), "part int, a string, b string"

    def store(rows):
        df = spark.createDataFrame(rows, schema)
        sync_partitions(df, root, "part")
        held = [int(v) for v in partition_values(spark, root, "part")]
        found = read_partitions(spark, root, df.schema, "part", T.IntegerType(), held).select("part", "a", "b")
        assert as_multiset(found.collect()) == as_multiset(rows)
        return found

    old = store([(1, "x", None), (1, "x", None), (2, "y", None), (3, "z", "z"), (4, None, None)])
    before = files_by(old, "part")
    # a repeated row less, a value in the other column, a partition less and a new one
    new = store([(1, "x", None), (2, None, "y"), (4, None, None), (5, "n", "")])
    after = files_by(new, "part")
    assert after[4] == before[4] and not after[1] & before[1] and not after[2] & before[2] and set(after) == {1, 2, 4, 5}
    assert old.count() == 5  # whoever reads the old version finishes
    assert files_by(store([(4, None, None)]), "part") == {4: before[4]}
    store([])


def test_replaced_builds_are_named_after_the_grace_period(spark, tmp_path):
    root = str(tmp_path)
    write_partitions(spark.range(2).withColumn("day", F.col("id")), root, "day", [0, 1])
    write_partition(spark.range(1), root, "day", 0)
    assert replaced_builds(spark, root, 0) == []  # day 1 still uses the first build
    write_partition(spark.range(1), root, "day", 1)
    assert len(replaced_builds(spark, root, 0)) == 1 and replaced_builds(spark, root, 3600) == []
    write_partition(spark.range(1), root, "day", 1)
    assert len(replaced_builds(spark, root, 0)) == 2


def test_a_version_is_written_once(spark, tmp_path):
    path = f"{tmp_path}/v/1.json"
    assert create_text(spark, path, "first") and not create_text(spark, path, "second")
    assert read_text(spark, path) == "first" and [p.name for p in (tmp_path / "v").glob("[!.]*")] == ["1.json"]


def test_retention_keeps_the_files_of_later_days(spark, tmp_path):
    # made-up sign-in attempts
    times = [None, "no time", *(f"2026-05-{d:02d} {h:02d}:00:00" for d in range(1, 20) for h in (1, 13))]
    rows = [(i, "a@x.com", "1.1.1.1", t, 0) for i, t in enumerate(times)]
    spark.createDataFrame(rows, "id long, email string, ip_address string, attempted_at string, success int").write.parquet(
        f"{tmp_path}/login_attempts.parquet")

    def keep(now):
        return log_jobs.login_attempts_retention(spark, str(tmp_path), now, f"{tmp_path}/kept").withColumn(
            "day", F.substring("attempted_at", 9, 2))

    first = files_by(keep("2026-06-04 12:00:00"), "day")  # from 5 May, noon
    later = keep("2026-06-09 12:00:00")
    assert {r.attempted_at for r in later.collect()} == {t for t in times[2:] if t >= "2026-05-10 12:00:00"}
    files = files_by(later, "day")
    assert min(first) == "05" and min(files) == "10"
    assert all(files[day] == first[day] for day in files if day > "10")
