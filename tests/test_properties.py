"""Properties that hold for any input: laws of the HP filter, least squares and premia."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from data_folder import tables
from macropanel import jobs
from macropanel.operators.hp import hp_filter, hp_solve
from macropanel.operators.regression import lag_regression

finite = st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, allow_infinity=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(finite, min_size=3, max_size=80), finite, finite,
       st.floats(min_value=0.1, max_value=1e5))
def test_hp_laws(values, a, b, lam):
    y = np.array(values)
    t = hp_solve(y, lam)
    assert np.isclose(t.sum(), y.sum(), rtol=1e-9, atol=1e-6 * (1 + np.abs(y).sum()))
    line = a + b * np.arange(len(y)) / len(y)
    assert np.allclose(hp_solve(line, lam), line, atol=1e-6 * (1 + abs(a) + abs(b)))
    # Linear: the trend of y + line is the trend of y plus the line.
    assert np.allclose(hp_solve(y + line, lam), t + line, atol=1e-6 * (1 + np.abs(y).max()))


def test_hp_result_ignores_row_order_and_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(f"s{k}", i, float(v)) for k in range(5)
            for i, v in enumerate(np.cumsum(rng.normal(size=30)))]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    base = {(r.k, r.t): r.v_trend for r in hp_filter(df, ["k"], "t", ["v"]).collect()}
    shuffled = df.orderBy(F.rand(1)).repartition(7)
    again = {(r.k, r.t): r.v_trend for r in hp_filter(shuffled, ["k"], "t", ["v"]).collect()}
    alone = {(r.k, r.t): r.v_trend
             for r in hp_filter(df.where(F.col("k") == "s2"), ["k"], "t", ["v"]).collect()}
    assert base == again
    assert all(base[key] == val for key, val in alone.items())


def test_lag_regression_residuals_are_orthogonal(spark):
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=60)) + 100
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(y)],
                               "k string, t int, v double")
    lagged, coefs = lag_regression(df, ["k"], "t", "v")
    c = coefs.first()
    rows = lagged.where(F.col("lag11").isNotNull()).orderBy("t").toPandas()
    x = rows[["lag8", "lag9", "lag10", "lag11"]].to_numpy()
    resid = rows["v"].to_numpy() - (c.intercept + x @ [c.b_lag8, c.b_lag9, c.b_lag10, c.b_lag11])
    assert abs(resid.sum()) < 1e-6 * len(resid) * np.abs(y).max()
    assert np.all(np.abs(resid @ (x - x.mean(axis=0))) < 1e-6 * np.abs(x).max() ** 2)


def test_premium_adjusted_yields_keep_the_rate_mean(spark):
    folder = tables("sf0.01")
    adjusted = jobs.term_premium_all_maturities(spark, folder).toPandas()
    rates = jobs.expected_real_rate(spark, folder).where(F.col("horizon") == 4).toPandas()
    m = adjusted.merge(rates, on=["survey_id", "economy", "date_quarter"])
    for _, g in m.groupby(["survey_id", "economy", "maturity_year"]):
        assert np.isclose(g["adjusted"].mean(), g["real_rate"].mean())
    premium = jobs.neutral_term_premium(spark, folder).toPandas()
    m = premium.merge(rates, on=["survey_id", "economy", "date_quarter"])
    for _, g in m.groupby(["survey_id", "economy", "proxy"]):
        assert np.isclose(g["values"].mean(), g["real_rate"].mean())
