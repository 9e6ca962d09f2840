"""Hodrick-Prescott trend of every series in a panel.

The trend t of a series y (n rows in period order) minimises

    sum_i (y_i - t_i)^2 + lam * sum_i (t_{i+1} - 2 t_i + t_{i-1})^2,

that is, it solves (I + lam D'D) t = y with D the second-difference matrix.
Neighbours are consecutive rows, so a missing period is stepped over. Fewer
than three rows return the input. A missing value makes that measure's trend
missing for the whole series.

The solution depends on y by a matrix that follows from n and lam alone. All
series of one length are therefore smoothed at once: short ones by a product
with that matrix, long ones by a convolution, whose weights are known in closed
form, and a correction at both ends.

Spark distributes the series: whole ones for ordinary (quarterly, monthly)
data, whose length is bounded by the calendar. Very long series (daily data)
are cut into overlapping chunks: the influence of a row on the trend decays
geometrically with distance (by about 0.894 per row at lam = 1600), so a margin
of a few hundred rows on each side of a chunk's core gives the exact trend to
well below 1e-9 while no task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LAMBDA = 1600.0
# Rows up to which a series is smoothed by the whole matrix.
SHORT = 128


def _penalty(t: np.ndarray) -> np.ndarray:
    """D'D t, down the columns."""
    bends = np.diff(t, 2, axis=0)
    out = np.zeros_like(t)
    out[:-2] += bends
    out[1:-1] -= 2 * bends
    out[2:] += bends
    return out


def _times(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``matrix @ columns``, but each column is rounded alike whatever stands beside it.

    So a series' trend does not depend on how the rows were dealt out over tasks.
    """
    out = np.zeros((len(matrix), columns.shape[1]))
    for weights, row in zip(matrix.T, columns):
        out += weights[:, None] * row
    return out


@lru_cache(maxsize=2 * SHORT)
def smoother(n: int, lam: float = DEFAULT_LAMBDA) -> np.ndarray:
    """The matrix that takes a series of ``n`` rows to its trend."""
    return np.linalg.inv(np.eye(n) + lam * _penalty(np.eye(n))) if n > 2 else np.eye(n)


def _convolved(y: np.ndarray, lam: float, root: complex) -> np.ndarray:
    """Trend of long series: as if nothing lay beyond their ends, then mended there.

    Without ends, row k steps away weighs Re(scale * root**k). What then is
    wrong in the first and last two rows is put right by the four ways in which
    a trend can fade out from an end.
    """
    n = len(y)
    fade = root ** np.arange(n)
    scale = 1 / (1j * np.sqrt(lam) * (1 / root - root))
    weights = (scale * fade).real
    size = 1 << (2 * n - 1).bit_length()
    kernel = np.concatenate([weights, np.zeros(size - 2 * n + 1), weights[:0:-1]])
    spectrum = np.fft.rfft(y, size, axis=0) * np.fft.rfft(kernel)[:, None]
    trend = np.fft.irfft(spectrum, size, axis=0)[:n]
    modes = np.stack([fade.real, fade.imag, fade.real[::-1], fade.imag[::-1]], axis=1)
    ends = [0, 1, -2, -1]
    wrong = (y - trend - lam * _penalty(trend))[ends]
    shares = np.linalg.inv((modes + lam * _penalty(modes))[ends])
    return trend + _times(modes, _times(shares, wrong))


def hp_solve(y: np.ndarray, lam: float = DEFAULT_LAMBDA) -> np.ndarray:
    """HP trend of each column of ``y`` (shape n or n x m).

    Columns holding a NaN give an all-NaN trend; other columns are unaffected.
    """
    y = np.asarray(y, dtype=float)
    if y.ndim == 1:
        return hp_solve(y[:, None], lam)[:, 0]
    n, lam = len(y), float(lam)
    if n <= SHORT:
        return _times(smoother(n, lam), y)
    middle = 1 - 0.5j / np.sqrt(lam) if lam else 1j
    root = middle - np.sqrt(middle ** 2 - 1)
    root = root if abs(root) < 1 else 1 / root
    if n * (1 - abs(root)) < 8:  # the ends are too near for their corrections to be told apart
        return _times(smoother.__wrapped__(n, lam), y)
    return _convolved(y, lam, root) if lam else y.copy()


def _as_nullable(values: np.ndarray) -> pd.Series:
    """Float values with NaN turned into missing, so Spark receives NULL."""
    s = pd.Series(values, dtype="Float64")
    return s.mask(np.isnan(values))


def _run_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Row positions where a new series starts in rows sorted by ``keys`` (NULL equals NULL)."""
    n = len(pdf)
    new = np.zeros(n, dtype=bool)
    if n:
        new[0] = True
    for k in keys:
        values, missing = pdf[k].to_numpy(), pdf[k].isna().to_numpy()
        new[1:] |= ~((values[1:] == values[:-1]) | (missing[1:] & missing[:-1])).astype(bool)
    return np.flatnonzero(new)


def _keys_as_text(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Integer keys as text: pandas holds integers with NULLs as floats, which merges large ones."""
    whole = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
    return df.withColumns({k: F.col(k).cast("string") for k in keys if isinstance(df.schema[k].dataType, whole)})


def _keys_restored(result: DataFrame, original: DataFrame, keys: Sequence[str]) -> DataFrame:
    return result.withColumns({k: F.col(k).cast(original.schema[k].dataType) for k in keys
                               if original.schema[k].dataType != result.schema[k].dataType})


def hp_filter(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
              lam: float = DEFAULT_LAMBDA, trend_names: Sequence[str] | None = None,
              keep: Sequence[str] = ()) -> DataFrame:
    """Add the HP trend of each value column, per series, as ``trend_names``.

    Rows are hash-partitioned by the series keys and sorted by keys and
    ``order`` inside each partition, so every series is a consecutive run;
    one Python call per partition then takes Arrow batch after batch and
    smooths all series of one length together, carrying a series cut by a batch
    boundary into the next batch. Output holds only ``keys``, ``order``,
    ``values``, the columns to ``keep`` and the trends. A series with a
    repeated ``order`` value is rejected with an error.
    """
    keys = list(keys)
    values = list(values)
    trend_names = list(trend_names or [f"{v}_trend" for v in values])
    cols = [*keys, order, *values, *keep]
    sub = _keys_as_text(df.select(*cols), keys)
    schema = T.StructType(
        [sub.schema[c] for c in cols] + [T.StructField(t, T.DoubleType()) for t in trend_names]
    )
    names = [f.name for f in schema.fields]

    def solve_runs(pdf: pd.DataFrame) -> pd.DataFrame:
        starts = _run_starts(pdf, keys)
        y = pdf[values].astype("float64").to_numpy(dtype=float, na_value=np.nan)
        at = pdf[order].to_numpy()
        repeated = np.append(False, at[1:] == at[:-1])
        repeated[starts] = False
        if repeated.any():
            raise ValueError(f"HP filter: series has a repeated {order!r} value")
        trend = np.empty_like(y)
        lengths = np.diff(np.append(starts, len(pdf)))
        for n in np.unique(lengths):
            rows = np.arange(n)[:, None] + starts[lengths == n]
            trend[rows] = hp_solve(y[rows].reshape(n, -1), lam).reshape(*rows.shape, -1)
        out = pdf.reset_index(drop=True)
        for j, name in enumerate(trend_names):
            out[name] = _as_nullable(trend[:, j])
        return out[names]

    def solve_partition(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = int(_run_starts(pdf, keys)[-1]) if keys else 0
            carry = pdf.iloc[last:]
            if last:
                yield solve_runs(pdf.iloc[:last])
        if carry is not None and len(carry):
            yield solve_runs(carry)

    spread = sub.repartition(*keys) if keys else sub.coalesce(1)
    solved = spread.sortWithinPartitions(*keys, order).mapInPandas(solve_partition, schema)
    return _keys_restored(solved, df, keys)


def end_weights(spark: SparkSession, rows: int, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """What each row adds to the trend of a series' last row: (n, from_end, weight).

    For series of 1 to ``rows`` rows; ``from_end`` counts from 0. The trend at
    the end of a sample is then a weighted sum, without smoothing the series.
    """
    table = [(n, k, float(w)) for n in range(1, rows + 1) for k, w in enumerate(smoother(n, lam)[-1][::-1])]
    return spark.createDataFrame(table, "n int, from_end int, weight double")


def hp_filter_long(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   lam: float = DEFAULT_LAMBDA, trend_name: str = "trend",
                   chunk_rows: int = 2048, margin_rows: int | None = None,
                   block: str | None = None) -> DataFrame:
    """HP trend of long series, solved in overlapping chunks of bounded size.

    Rows are numbered within each series without a whole-series window: row
    counts per (series, block) are accumulated into offsets, and rows are
    numbered inside their block. ``block`` defaults to the calendar year of
    ``order``. Each row joins the solve windows of every chunk whose core lies
    within ``margin_rows`` of it; each chunk returns only its core rows.
    Series with at most ``chunk_rows + margin_rows`` rows are solved exactly.
    The influence of a row fades over a distance that grows with the fourth root
    of ``lam``; the default margin follows it (320 rows at 1600).
    """
    cols = [*keys, order, value]
    sub = _keys_as_text(df.select(*cols), keys).withColumn(
        "_block", F.col(block) if block else F.year(order)
    )
    counts = sub.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_cnt"))
    by_series = Window.partitionBy(*keys)
    counts = counts.withColumns({
        "_offset": F.coalesce(
            F.sum("_cnt").over(by_series.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        "_n": F.sum("_cnt").over(by_series),
    })
    in_block = Window.partitionBy(*keys, "_block").orderBy(order)
    numbered = (
        sub.join(counts, [*keys, "_block"])
        .withColumn("_idx", F.col("_offset") + F.row_number().over(in_block) - 1)
    )
    size = int(chunk_rows)
    margin = int(margin_rows or np.ceil(320 * max(1.0, lam / 1600) ** 0.25))
    last_chunk = F.floor((F.col("_n") - 1) / size)
    first = F.greatest(F.lit(0), F.ceil((F.col("_idx") - margin - size + 1) / size))
    last = F.least(last_chunk, F.floor((F.col("_idx") + margin) / size))
    assigned = numbered.select(
        *cols, "_idx",
        F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("_chunk"),
    )
    solved = hp_filter(assigned, [*keys, "_chunk"], "_idx", [value], lam, [trend_name], keep=[order])
    core = solved.where(F.floor(F.col("_idx") / size) == F.col("_chunk"))
    return _keys_restored(core.select(*cols, trend_name), df, keys)
