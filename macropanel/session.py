"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and only set here when nothing set it (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Rows that a task sorts or groups in memory without spilling, with room to spare.
ROWS_A_PARTITION = 250_000


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "macropanel",
                  timezone: str = "UTC", extra: dict | None = None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", timezone)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark


def has_shared_folder(spark: SparkSession) -> bool:
    """Whether :func:`shared_folder` can give a folder (set, or local mode)."""
    try:
        shared_folder(spark)
        return True
    except RuntimeError:
        return False


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and job outputs that all executors share.

    Uses the session's checkpoint folder. When none is set and Spark runs in
    local mode, a fresh local folder is created and registered; on a cluster a
    missing setting is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:  # sessions without a local SparkContext
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs") from exc
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="macropanel-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    base = shared_folder(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "runs", job, uuid.uuid4().hex)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, jobs shuffle ``rows`` rows into as many partitions as hold them in memory.

    With a fixed number of partitions each one grows with the input, until grouping and sorting
    spill. Adaptive execution joins partitions that turn out small, and never splits those of a
    grouping, so the number to start from has to follow the rows. It is never set below the session's own.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    own = spark.conf.get(name, None)
    least = int(own or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(name, max(least, -(-rows // ROWS_A_PARTITION)))
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, own)
