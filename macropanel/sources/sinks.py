"""Table sinks: ordinary Parquet, one folder per run, nothing ever removed.

A job may run again in the same folder, after a stop or on newer input. Each
run writes its rows to a folder of its own, ``<table>/run=<id>``, so a later
run neither fails on nor damages what an earlier one left. Run ids sort by
time; readers take the latest run of what they read (:func:`latest_run`,
:func:`latest_attempts`). Deleting old runs is left to whoever owns the folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """An id that sorts after all earlier ones; a letter keeps it from reading as a number."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex}"


def new_attempt() -> str:
    """Name of a partition folder for one attempt to write; later attempts sort last."""
    return f"attempt=a{time.time_ns():020d}{uuid.uuid4().hex}"


def latest_attempts(df: DataFrame, batch_col: str) -> DataFrame:
    """Rows of the last attempt at each batch: a batch that was written again counts once."""
    last = df.groupBy(batch_col).agg(F.max("attempt").alias("attempt"))
    return df.join(last, [batch_col, "attempt"], "left_semi").drop("attempt")


def write_run(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new run of ``table``; returns the run's id."""
    run = new_run_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/run={run}")
    return run


def write_new_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new run of ``table`` and return the rows read back, with its columns.

    The columns are declared on reading, so a result without rows reads back
    as an empty table, and partition values keep their type.
    """
    run = write_run(df, table, partition_by)
    return (df.sparkSession.read.schema(df.schema).parquet(f"{table.rstrip('/')}/run={run}")
            .select(*df.columns))


def latest_run(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the latest run of ``table``."""
    rows = spark.read.parquet(table)
    return rows.where(F.col("run") == rows.agg(F.max("run")).first()[0]).drop("run")
