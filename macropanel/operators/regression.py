"""Per-series least squares of a level on its own lags, and the Hamilton trend.

Hamilton (2018) replaces the HP filter by the fitted values of a regression of
y_t on an intercept and y_{t-h}, ..., y_{t-h-p+1}; with quarterly data h = 8 and
p = 4, so the regressors are the levels 8 to 11 rows back.

Lags come from a window over each series; the complete rows of a series, whose
number the calendar bounds, are gathered in one array. The fit works on those
rows themselves: covariances would square the condition number and lose real
directions of smooth series. The solution is the least-squares solution of
minimum Euclidean norm over all coefficients, intercept included, so exactly
collinear lags (a straight-line series) still get a unique answer; fitted
values are the same for every least-squares solution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.operators.panel import add_lags

HAMILTON_LAGS = (8, 9, 10, 11)


def lag_rows(lagged: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    """One row per series: its complete rows as arrays of [y, x...], in any order."""
    complete = lagged.where(F.col(y).isNotNull() & ~F.isnan(y))
    for x in xs:
        complete = complete.where(F.col(x).isNotNull())
    values = F.array(*[F.col(c).cast("double") for c in [y, *xs]])
    return complete.groupBy(*keys).agg(F.sort_array(F.collect_list(values)).alias("rows"))


def fit_rows(rows: np.ndarray) -> tuple[float, ...]:
    """n_obs, means of y and x, intercept, slopes and R2 of the fit of column 0 on the others."""
    y, x = rows[:, 0], rows[:, 1:]
    coefs = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    # Refitting the residual removes the rounding of large levels.
    rest = y - coefs[0] - x @ coefs[1:]
    coefs += np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), rest, rcond=None)[0]
    spread = ((y - y.mean()) ** 2).sum()
    left = ((y - coefs[0] - x @ coefs[1:]) ** 2).sum()
    r2 = 1 - left / spread if y.min() < y.max() else None
    return (len(y), y.mean(), *x.mean(axis=0), *coefs, r2)


def solve_lag_regression(series: DataFrame, keys: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """Coefficients per series from :func:`lag_rows`, with means kept for prediction.

    Columns: keys, n_obs, y_mean, m_<x>..., intercept, b_<x>..., r2 (NULL when y is constant).
    """
    names = ["y_mean", *[f"m_{x}" for x in xs], "intercept", *[f"b_{x}" for x in xs], "r2"]
    fit_type = T.StructType([T.StructField("n_obs", T.LongType())]
                            + [T.StructField(n, T.DoubleType()) for n in names])

    @F.pandas_udf(fit_type)
    def fit(rows: pd.Series) -> pd.DataFrame:
        fits = [fit_rows(np.stack(r)) for r in rows]
        return pd.DataFrame(fits, columns=fit_type.names).astype({"r2": "Float64"})

    return series.withColumn("fit", fit("rows")).select(*keys, "fit.*")


def lag_regression(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   lags: Sequence[int] = HAMILTON_LAGS) -> tuple[DataFrame, DataFrame]:
    """Fit ``value`` on an intercept and its lags, per series.

    Returns ``(lagged, coefficients)``: the input rows with ``lag<n>`` columns,
    and one coefficient row per series that has at least one complete row.
    """
    lagged = add_lags(df, keys, order, value, lags)
    xs = [f"lag{n}" for n in lags]
    coefs = solve_lag_regression(lag_rows(lagged, keys, value, xs), keys, xs)
    return lagged, coefs


def hamilton_trend(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   lags: Sequence[int] = HAMILTON_LAGS, trend_col: str = "trend") -> DataFrame:
    """Add the in-sample Hamilton trend: fitted values where all lags exist, else NULL.

    Fitted values are computed in centred form, y_mean + sum b (x - x_mean),
    which avoids cancellation between the intercept and large levels.
    """
    lagged, coefs = lag_regression(df, keys, order, value, lags)
    xs = [f"lag{n}" for n in lags]
    fitted = F.col("y_mean")
    for x in xs:
        fitted = fitted + F.col(f"b_{x}") * (F.col(x) - F.col(f"m_{x}"))
    keep = [c for c in df.columns]
    return (
        lagged.join(coefs, list(keys), "left")
        .withColumn(trend_col, fitted)
        .select(*keep, trend_col)
    )
