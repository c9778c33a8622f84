"""Session-level helpers: where jobs keep their state, and small file-system checks.

Jobs that write tables or stream checkpoints keep them below the folder named by the session's
``spark.checkpoint.dir`` (a shared folder on a cluster). Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "salespulse"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; any other master must set it,
    because a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    folder = tempfile.mkdtemp(prefix="salespulse-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so that reruns find their earlier state."""
    fs, path = _fs_and_path(spark, source)
    digest = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{_ROOT}/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_dir(spark)}/{_ROOT}/{job}/run-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the session's file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a cutoff record) through the session's file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that readers see whole or not at all; False, with nothing written, if it exists already."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath) and fs.rename(_fs_and_path(spark, draft)[1], hpath):
        return True
    fs.delete(_fs_and_path(spark, draft)[1], False)
    return False


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
