"""Run folders for job outputs: every write goes to a new folder, nothing existing is deleted.

A job given an output location writes into a fresh child folder named
``<prefix>-<nanosecond time>-<random>``; the newest child that holds Spark's
``_SUCCESS`` marker is the current result.  Re-running a job therefore
replaces the current result without appending twice and without removing
anything, and a crashed run leaves at most an incomplete folder that readers
ignore.  Paths are handled through the Hadoop FileSystem API, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def fresh_dir(base: str, prefix: str = "run") -> str:
    """A child path of ``base`` that no earlier run can have used; names sort by creation time."""
    return f"{base.rstrip('/')}/{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_children(spark: SparkSession, base: str, prefix: str = "run") -> list[str]:
    """Children with a ``_SUCCESS`` marker, oldest first."""
    return [f"{base.rstrip('/')}/{name}" for name in child_dirs(spark, base)
            if name.startswith(prefix + "-") and exists(spark, f"{base.rstrip('/')}/{name}/_SUCCESS")]


def latest(spark: SparkSession, base: str, prefix: str = "run") -> str | None:
    done = complete_children(spark, base, prefix)
    return done[-1] if done else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Add the ``_SUCCESS`` marker to an output of several parts, once all are written."""
    p, fs = _path(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(p).close()


def output_dir(spark: SparkSession, given: str | None, name: str) -> str:
    """Where a job writes: a fresh run folder under ``given``, or a new folder under the checkpoint directory."""
    if given:
        return fresh_dir(given)
    from fieldwork.session import work_dir
    return work_dir(spark, name)
