"""Session helpers.

Library code never changes settings of a session it did not create, with one
exception: when ``spark.checkpoint.dir`` is unset (a laptop or test session),
``work_dir`` points it at a fresh private folder so checkpoints and job
outputs have somewhere to go.  On a cluster the setting names a shared folder
and is used as is.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fieldwork") -> SparkSession:
    """A local session tuned for small tables (tests, benchmarks, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared checkpoint folder.

    Raises when a cluster session names none: executors and the driver would
    each write to folders that the others cannot read.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="fieldwork-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the session's checkpoint directory for one job's outputs.

    The folder name carries a random suffix, so concurrent or repeated runs never
    collide; callers that need a stable location (restartable streams, upsert
    targets) pass their own path instead.
    """
    return os.path.join(ensure_checkpoint_dir(spark), *parts, uuid.uuid4().hex[:12])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fieldwork`` importable in Python workers on every executor (once per Spark application).

    Jobs run NumPy code in ``mapInPandas``/``applyInPandas``; the functions are
    pickled by reference, so executors must import this package.  The package
    is zipped on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fieldwork-pkg-"), "fieldwork.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
