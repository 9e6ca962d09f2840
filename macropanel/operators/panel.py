"""Panel operators over keyed series: lags, quasi-differences, demeaning, reshaping.

A series is the set of rows sharing the key columns, ordered by a period
column. Lags count rows, not calendar steps, so a missing period is stepped
over. Window partitions are single series of periodic data, whose length is
bounded by the calendar, not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def add_lags(df: DataFrame, keys: Sequence[str], order: str, value: str,
             lags: Sequence[int], prefix: str = "lag") -> DataFrame:
    """Add ``{prefix}{n}``: the value ``n`` rows earlier in the series (NULL if none)."""
    w = series_window(keys, order)
    return df.withColumns({f"{prefix}{n}": F.lag(value, n).over(w) for n in lags})


def quasi_difference(value: Column, previous: Column, rho: float) -> Column:
    """x - rho * previous x; NULL where there is no previous value."""
    return value - F.lit(rho) * previous


def demean(df: DataFrame, keys: Sequence[str], value: str,
           mean_col: str = "series_mean", out_col: str = "demeaned") -> DataFrame:
    """Add the whole-sample mean of each series and the value minus it."""
    mean = F.avg(value).over(Window.partitionBy(*keys))
    return df.withColumn(mean_col, mean).withColumn(out_col, F.col(value) - F.col(mean_col))


def to_long(df: DataFrame, ids: Sequence[str], measures: Mapping[str, str],
            label_col: str = "proxy", value_col: str = "values") -> DataFrame:
    """Turn measure columns into (label, value) rows, keeping NULL values.

    ``measures`` maps each output label to its source column.
    """
    pairs = [F.struct(F.lit(label).alias(label_col), F.col(src).cast("double").alias(value_col))
             for label, src in measures.items()]
    return (
        df.select(*ids, F.explode(F.array(*pairs)).alias("_m"))
        .select(*ids, F.col(f"_m.{label_col}").alias(label_col),
                F.col(f"_m.{value_col}").alias(value_col))
    )


def join_many(frames: Sequence[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """Fold a list of frames into one by joining on ``on``."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), how)
    return out
