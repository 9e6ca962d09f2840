"""Keeping the current version of rows that arrive repeatedly or get revised.

Feeds deliver the same row more than once and send revisions later under the
same natural key. Both operators remove exact copies with an aggregation first,
so copies collapse in the map-side partial aggregate before any shuffle; a key
holding a large share of copies therefore never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_distinct_rows(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Distinct rows carrying the greatest ``time_col`` of their key.

    Keys compare NULL-safely (NULL equals NULL). Distinct rows that tie on the
    greatest time are all kept; identical copies appear once.
    """
    distinct = df.distinct()
    newest = F.max(time_col).over(Window.partitionBy(*key))
    return (
        distinct.withColumn("_newest", newest)
        .where(F.col(time_col) == F.col("_newest"))
        .drop("_newest")
    )


def mean_at_time(df: DataFrame, key: Sequence[str], time_col: str, value_col: str,
                 out_col: str = "value") -> DataFrame:
    """Per key and time, the mean of the distinct values carried at that time.

    Uses a single-distinct aggregate, which Spark plans as a map-side distinct
    followed by one exchange on ``key + time``.
    """
    return df.groupBy(*key, time_col).agg(
        F.expr(f"avg(DISTINCT `{value_col}`)").alias(out_col)
    )


def latest_value(df: DataFrame, key: Sequence[str], time_col: str, value_col: str,
                 out_col: str = "value") -> DataFrame:
    """Per key, the latest time and the mean of the distinct values at that time."""
    per_time = mean_at_time(df, key, time_col, value_col, "_v")
    return per_time.groupBy(*key).agg(
        F.max(time_col).alias(time_col),
        F.max_by("_v", time_col).alias(out_col),
    )


def current_at(df: DataFrame, key: Sequence[str], time: Column, cuts: Sequence[int]) -> DataFrame:
    """The rows that were current at each of several times, with the time's place in ``cuts`` as ``cut``.

    ``cuts`` rises; ``time`` and ``cuts`` are numbers of one unit. Current at a cut are the distinct
    rows with the greatest time before it, per key. A row is repeated only for the
    cuts at which no later revision had come yet.
    """
    reached = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= time))
    seen = (df.distinct().withColumns({"_time": time, "_from": reached})
            .where(F.col("_from") < len(cuts)))
    newest = F.max("_time").over(Window.partitionBy(*key, "_from"))
    later = Window.partitionBy(*key).orderBy("_from").rangeBetween(1, Window.unboundedFollowing)
    return (
        seen.withColumn("_newest", newest).where(F.col("_time") == F.col("_newest"))
        .withColumn("_until", F.coalesce(F.min("_from").over(later), F.lit(len(cuts))) - 1)
        .withColumn("cut", F.explode(F.sequence("_from", "_until")))
        .drop("_time", "_from", "_newest", "_until")
    )
