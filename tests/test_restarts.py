"""Smooth series, large ids, sheet cells without positions, and writes that are repeated after a stop."""

import numpy as np

from macropanel.functions import columns
from macropanel.operators.hp import hp_filter, hp_solve
from macropanel.operators.regression import HAMILTON_LAGS, hamilton_trend
from macropanel.streaming.sink import UpdateLog


def test_hamilton_trend_of_smooth_series_matches_dense_fit(spark):
    t = np.arange(115.0)
    curves = {"logistic": 100 / (1 + np.exp(-(t - 50) / 12)), "cubic": 50 + (t / 20) ** 3, "quartic": 80 + (t / 25) ** 4,
              "line": 10 + 2 * t, "noisy": 100 + t + np.random.default_rng(1).normal(size=115)}
    rows = [(name, i, float(v)) for name, curve in curves.items() for i, v in enumerate(curve)]
    got = hamilton_trend(spark.createDataFrame(rows, "s string, t int, y double"), ["s"], "t", "y").toPandas()
    for name, y in curves.items():
        x = np.column_stack([np.ones(104), *[y[11 - lag:115 - lag] for lag in HAMILTON_LAGS]])
        u, s, vt = np.linalg.svd(x, full_matrices=False)
        fit = u[:, s > s[0] * 115 * np.finfo(float).eps] @ (u[:, s > s[0] * 115 * np.finfo(float).eps].T @ y[11:])
        trend = got[got.s == name].sort_values("t").trend.to_numpy(float)
        assert np.isnan(trend[:11]).all()
        assert np.abs(trend[11:] - fit).max() < 1e-5, name


def test_series_with_neighbouring_large_ids_or_null_stay_apart(spark):
    ids = [2 ** 53, 2 ** 53 + 1, None]
    y = np.random.default_rng(2).normal(size=(3, 12))
    rows = [(code, i, float(y[k, i])) for k, code in enumerate(ids) for i in range(12)]
    got = hp_filter(spark.createDataFrame(rows, "code long, t int, y double"), ["code"], "t", ["y"]).collect()
    for k, code in enumerate(ids):
        trend = [r.y_trend for r in sorted((r for r in got if r.code == code), key=lambda r: r.t)]
        assert np.allclose(trend, hp_solve(y[k], 1600))


def test_numbers_with_exponents(spark):
    df = spark.createDataFrame([("5e-05",), ("1,5E3",), ("e5",)], "c string")
    assert [r[0] for r in df.select(columns.decimal_number("c")).collect()] == [5e-05, 1500.0, None]


def test_replayed_batch_with_slightly_other_sums_counts_once(spark, tmp_path):
    log = UpdateLog(spark, str(tmp_path), ["k"])
    for value in (0.1 + 0.2, 0.3):
        log.write_batch(spark.createDataFrame([("x", value)], "k string, v double"), 7)
    assert [tuple(r) for r in log.read().select("k", "v").collect()] == [("x", 0.3)]
