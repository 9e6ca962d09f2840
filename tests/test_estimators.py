"""Trend estimators against known answers and dense brute-force solutions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folder import tables
from compare import duckdb_views
from macropanel import jobs
from macropanel.operators.hp import hp_filter, hp_filter_long, hp_solve
from macropanel.operators.regression import hamilton_trend, lag_regression
from macropanel.plans import bonds, bonds_sql, series_sql, survey_sql


def hp_dense(y, lam=1600.0):
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3:
        return y.copy()
    d = np.zeros((n - 2, n))
    for i in range(n - 2):
        d[i, i:i + 3] = [1, -2, 1]
    return np.linalg.solve(np.eye(n) + lam * d.T @ d, y)


def hamilton_dense(y):
    """Fitted values of y_t on [1, y_{t-8..t-11}] by SVD least squares; NaN before row 12."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    out = np.full(n, np.nan)
    if n < 12:
        return out, None
    x = np.column_stack([np.ones(n - 11)] + [y[11 - k:n - k] for k in (8, 9, 10, 11)])
    beta, *_ = np.linalg.lstsq(x, y[11:], rcond=None)
    out[11:] = x @ beta
    return out, beta


def test_hp_known_answers():
    assert np.allclose(hp_solve([1, 4, 2, 8, 5], 1600),
                       [1.59967526, 2.80014989, 4.00024972, 5.20034986, 6.39957527], atol=1e-8)
    assert np.allclose(hp_solve([0, 1, 0], 1), [2 / 7, 3 / 7, 2 / 7])
    assert np.allclose(hp_solve([3.0, 5.0]), [3.0, 5.0])
    line = np.arange(40) * 0.7 + 2
    assert np.allclose(hp_solve(line), line)
    rng = np.random.default_rng(1)
    y = rng.normal(size=77)
    assert np.isclose(hp_solve(y).sum(), y.sum())
    assert np.allclose(hp_solve(y), hp_dense(y))
    both = np.column_stack([y, y])
    both[3, 1] = np.nan
    t = hp_solve(both)
    assert np.allclose(t[:, 0], hp_dense(y)) and np.isnan(t[:, 1]).all()


def test_hp_filter_panel_edge_cases(spark):
    rows = []
    for i, v in enumerate([1, 4, 2, 8, 5]):
        rows.append(("a", i, float(v)))
    rows += [("b", 0, 3.0), ("b", 1, 9.0)]                           # two rows: input returned
    rows += [("c", 0, 1.0), ("c", 1, None), ("c", 2, 2.0), ("c", 3, 4.0)]  # NULL: all NULL
    rows += [(None, 5, 1.0), (None, 1, 2.0), (None, 3, 3.0)]           # NULL key is its own series
    df = spark.createDataFrame(rows, "k string, t int, v double")
    out = {(r.k, r.t): r.v_trend for r in hp_filter(df, ["k"], "t", ["v"]).collect()}
    assert np.allclose([out[("a", i)] for i in range(5)],
                       [1.59967526, 2.80014989, 4.00024972, 5.20034986, 6.39957527])
    assert out[("b", 0)] == 3.0 and out[("b", 1)] == 9.0
    assert all(out[("c", i)] is None for i in range(4))
    assert np.allclose([out[(None, t)] for t in (1, 3, 5)], hp_dense([2.0, 3.0, 1.0]))


def test_hp_filter_rejects_repeated_period(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 3.0)],
                               "k string, t int, v double")
    with pytest.raises(Exception, match="repeated"):
        hp_filter(df, ["k"], "t", ["v"]).collect()


def test_hp_filter_long_chunks_match_exact(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2010, 1, 1)
    rows = []
    for bond, n in (("x", 1500), ("y", 90)):
        y = np.cumsum(rng.normal(size=n)) + 5
        days = np.sort(rng.choice(4000, size=n, replace=False))
        rows += [(bond, start + dt.timedelta(days=int(d)), float(v)) for d, v in zip(days, y)]
    df = spark.createDataFrame(rows, "bond string, day date, y double")
    got = hp_filter_long(df, ["bond"], "day", "y", chunk_rows=200, margin_rows=320).toPandas()
    assert len(got) == len(rows)
    for bond, g in got.groupby("bond"):
        g = g.sort_values("day")
        assert np.abs(g["trend"].to_numpy() - hp_dense(g["y"].to_numpy())).max() < 1e-6


def test_hamilton_known_answer(spark):
    t = np.arange(20)
    y = 100 + t + (t ** 2 % 7) + (t ** 3 % 5) / 2
    df = spark.createDataFrame([("s", int(i), float(v)) for i, v in zip(t, y)],
                               "k string, t int, v double")
    got = hamilton_trend(df, ["k"], "t", "v").orderBy("t").toPandas()["trend"]
    assert got[:11].isna().all()
    want = [113.104809, 116.861120, 116.164672, 116.813422, 117.597041, 117.545194,
            121.406508, 121.048397, 124.458838]
    assert np.allclose(got[11:].to_numpy(dtype=float), want, atol=1e-6)


def test_hamilton_collinear_and_short(spark):
    rows = [("line", i, 50.0 + 2.5 * i) for i in range(20)]
    rows += [("short", i, float(i * i)) for i in range(11)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = hamilton_trend(df, ["k"], "t", "v").toPandas()
    line = got[got.k == "line"].sort_values("t")
    assert np.allclose(line["trend"].to_numpy(dtype=float)[11:], line["v"].to_numpy()[11:])
    assert got[got.k == "short"]["trend"].isna().all()
    _, coefs = lag_regression(df, ["k"], "t", "v")
    c = coefs.where(F.col("k") == "line").first()
    _, beta = hamilton_dense(line["v"].to_numpy())
    mine = [c.intercept, c.b_lag8, c.b_lag9, c.b_lag10, c.b_lag11]
    assert np.allclose(mine, beta, atol=1e-6)  # minimum-norm solution


def _current_series(folder):
    return duckdb_views(folder).sql(series_sql.CURRENT_SERIES_POINTS_SQL).df()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_series_trends_match_dense(spark, dataset):
    folder = tables(dataset)
    cur = _current_series(folder)
    hp = jobs.hp_trend(spark, folder).toPandas()
    ham = jobs.hamilton_trend(spark, folder).toPandas()
    fit = jobs.ols_lag_fit(spark, folder).toPandas().set_index("code")
    gdp_codes = set(fit.index)
    assert len(hp) == len(cur)
    for code, g in cur.groupby("code"):
        g = g.sort_values("period")
        h = hp[hp.code == code].sort_values("period")
        assert np.allclose(h["trend"].to_numpy(dtype=float), hp_dense(g["value"].to_numpy()),
                           rtol=1e-9, atol=1e-7)
        if g["frequency"].iloc[0] != "Q":
            continue
        want, beta = hamilton_dense(g["value"].to_numpy())
        got = ham[ham.code == code].sort_values("period")["trend"].to_numpy(dtype=float)
        assert np.allclose(got, want, rtol=1e-8, atol=1e-6, equal_nan=True)
        if code in gdp_codes:
            row = fit.loc[code]
            assert row["n_obs"] == len(g) - 11
            resid = g["value"].to_numpy()[11:] - want[11:]
            tss = ((g["value"].to_numpy()[11:] - g["value"].to_numpy()[11:].mean()) ** 2).sum()
            assert np.isclose(row["r2"], 1 - (resid ** 2).sum() / tss, atol=1e-6)
            assert np.allclose([row.intercept, row.b8, row.b9, row.b10, row.b11], beta,
                               rtol=1e-4, atol=1e-4)


def test_gdp_gaps_and_forecast(spark):
    folder = tables("sf0.01")
    cur = _current_series(folder)
    hp = jobs.gdp_gap_hp(spark, folder).toPandas()
    ham = jobs.gdp_gap_hamilton(spark, folder).toPandas()
    fc = jobs.hamilton_gdp_forecast(spark, folder).toPandas()
    for code in hp.code.unique():
        g = cur[cur.code == code].sort_values("period")
        y = g["value"].to_numpy()
        t = hp_dense(y)
        got = hp[hp.code == code].sort_values("date_quarter")
        assert np.allclose(got["gap_hp"].to_numpy(dtype=float), (y / t - 1) * 100, atol=1e-7)
        fitted, beta = hamilton_dense(y)
        got = ham[ham.code == code].sort_values("date_quarter")
        assert np.allclose(got["gap_hamilton"].to_numpy(dtype=float), (y / fitted - 1) * 100,
                           atol=1e-6, equal_nan=True)
        f = fc[fc.code == code].sort_values("step")
        n = len(y)
        want = [beta[0] + sum(beta[j + 1] * y[n + k - lag - 1]
                              for j, lag in enumerate((8, 9, 10, 11))) for k in range(1, 9)]
        assert list(f["step"]) == list(range(1, 9))
        assert np.allclose(f["forecast"].to_numpy(dtype=float), want, rtol=1e-6)
        last = pd.Timestamp(g["period"].iloc[-1])
        assert pd.Timestamp(f["date_quarter"].iloc[0]) == last + pd.DateOffset(months=3)


def test_real_time_gap_matches_brute_force(spark):
    folder = tables("sf0.01")
    con = duckdb_views(folder)
    points = con.sql("""
        SELECT p.code, CAST(date_trunc('quarter', p.ref_date) AS DATE) AS period,
               p.published_at, avg(DISTINCT p.value) AS value
        FROM series_points p JOIN series_catalog c USING (code)
        WHERE c.name = 'GDP at market prices, volume index, seasonally adjusted'
          AND p.ref_date IS NOT NULL AND p.value IS NOT NULL AND NOT isnan(p.value)
        GROUP BY ALL""").df()
    got = jobs.gdp_real_time_gap(spark, folder)
    got = got.withColumn("vintage", F.unix_micros("vintage")).toPandas()
    got["vintage"] = pd.to_datetime(got["vintage"], unit="us")
    points["published_at"] = points["published_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    expected = 0
    for code, g in points.groupby("code"):
        vintages = sorted(g["published_at"].unique())
        for v in vintages[:: max(1, len(vintages) // 12)]:
            known = g[g.published_at <= v].sort_values("published_at")
            snap = known.groupby("period").last().sort_index()
            y = snap["value"].to_numpy()
            t = hp_dense(y)
            row = got[(got.code == code) & (got.vintage == pd.Timestamp(v))]
            assert len(row) == 1
            assert pd.Timestamp(row["last_quarter"].iloc[0]) == pd.Timestamp(snap.index[-1])
            assert np.isclose(row["trend"].iloc[0], t[-1], rtol=1e-9)
            assert np.isclose(row["gap_hp"].iloc[0], (y[-1] / t[-1] - 1) * 100, atol=1e-7)
        expected += len(vintages)
    assert len(got) == expected


def test_bond_daily_trend_chunked_is_exact(spark):
    folder = tables("sf0.01")
    quotes = bonds.typed_quotes(spark.read.parquet(f"{folder}/bond_quotes.parquet"))
    got = bonds.daily_hp_trend(quotes, chunk_rows=256, margin_rows=320).toPandas()
    daily = bonds.daily_yields(quotes).toPandas()
    assert len(got) == len(daily)
    for key, g in got.groupby(["issuer", "bond_type", "maturity_date"]):
        g = g.sort_values("base_date")
        assert np.abs(g["trend"].to_numpy() - hp_dense(g["buy_rate"].to_numpy())).max() < 1e-6


def test_yield_quantiles_rank_within_tolerance(spark):
    folder = tables("sf0.01")
    got = jobs.bond_yield_quantiles(spark, folder).toPandas()
    quotes = duckdb_views(folder).sql(bonds_sql.TYPED_BOND_QUOTES_SQL).df()
    q = quotes[(quotes.bond_type == "Inflation-Linked Semiannual") & quotes.buy_rate.notna()].copy()
    q["maturity_year"] = pd.to_datetime(q.maturity_date).dt.year
    q["year"] = pd.to_datetime(q.base_date).dt.year
    groups = dict(list(q.groupby(["issuer", "maturity_year", "year"])))
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = np.sort(groups[(r.issuer, r.maturity_year, r.year)]["buy_rate"].to_numpy())
        n = len(vals)
        assert r.quotes == n
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact = vals[int(np.ceil(p * n)) - 1] if p * n > 0 else vals[0]
            rank = np.searchsorted(vals, v, side="right")
            want_rank = np.searchsorted(vals, exact, side="right")
            assert v in vals and abs(rank - want_rank) <= 0.01 * n + 1e-9


def test_neutral_survey_and_long_bond_match_dense(spark):
    folder = tables("sf0.01")
    con = duckdb_views(folder)
    er = con.sql(survey_sql.EXPECTED_REAL_RATE_SQL).df()
    er["date_quarter"] = pd.to_datetime(er["date_quarter"])
    got = jobs.neutral_survey(spark, folder).toPandas()
    got["date_quarter"] = pd.to_datetime(got["date_quarter"])
    for (sid, eco), g in er.groupby(["survey_id", "economy"]):
        h1 = g[g.horizon == 1].sort_values("date_quarter")
        h4 = g[g.horizon == 4].set_index("date_quarter")["real_rate"]
        trend = pd.Series(hp_dense(h1["real_rate"].to_numpy()), index=h1["date_quarter"])
        both = sorted(set(trend.index) & set(h4.index))
        mine = got[(got.survey_id == sid) & (got.economy == eco)]
        assert len(mine) == 2 * len(both)
        hp_rows = mine[mine.proxy == "survey_1y_hp"].set_index("date_quarter")["values"]
        assert np.allclose([hp_rows[q] for q in both], [trend[q] for q in both], atol=1e-7)
    yields = con.sql(bonds_sql.BOND_PROXY_YIELDS_SQL).df()
    lb = jobs.neutral_long_bond(spark, folder).toPandas()
    y45 = yields[yields.maturity_year == 2045]
    assert len(lb) == len(y45)
    for issuer, g in y45.groupby("issuer"):
        g = g.sort_values("date_quarter")
        mine = lb[lb.issuer == issuer].sort_values("date_quarter")
        assert np.allclose(mine["bond_2045_hp"].to_numpy(), hp_dense(g["bid_yield"].to_numpy()))


def test_real_rate_curve_hp_matches_dense(spark):
    folder = tables("sf0.01")
    got = jobs.real_rate_curve_hp(spark, folder).toPandas()
    curve = duckdb_views(folder).sql(survey_sql.REAL_RATE_TERM_STRUCTURE_SQL).df()
    assert len(got) == len(curve)
    for key, g in got.groupby(["survey_id", "economy", "calc_base", "horizon"]):
        g = g.sort_values("date_quarter")
        assert np.allclose(g["trend"].to_numpy(dtype=float), hp_dense(g["real_rate"].to_numpy()))


def test_hp_filter_series_split_across_arrow_batches(spark):
    rng = np.random.default_rng(11)
    rows = [(k % 3 if k else None, f"s{k}", i, float(v)) for k in range(6)
            for i, v in enumerate(np.cumsum(rng.normal(size=23)))]
    df = spark.createDataFrame(rows, "g int, k string, t int, v double")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        got = hp_filter(df, ["g", "k"], "t", ["v"]).toPandas()
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(rows)
    for k, g in got.groupby("k"):
        g = g.sort_values("t")
        assert np.allclose(g["v_trend"].to_numpy(dtype=float), hp_dense(g["v"].to_numpy()))


# Beyond 1e5 the dense solution itself is no longer right to 1e-7: rounding grows with lam.
@pytest.mark.parametrize("lam", [0.5, 1600.0, 1e5])
@pytest.mark.parametrize("n", [1, 2, 3, 128, 129, 700])
def test_hp_solve_matches_dense_at_every_length(n, lam):
    y = 100 + np.cumsum(np.random.default_rng(n).normal(size=(n, 2)), axis=0)
    want = np.column_stack([hp_dense(y[:, j], lam) for j in range(2)])
    assert np.allclose(hp_solve(y, lam), want, rtol=0, atol=1e-7)


def test_vintage_panel_ends_in_the_real_time_gap_and_the_final_gap(spark):
    folder = tables("sf0.001")
    panel = jobs.gdp_gap_hp_vintage_panel(spark, folder).toPandas()
    assert not panel.duplicated(["code", "vintage", "date_quarter"]).any()
    ends = panel.sort_values("date_quarter").groupby(["code", "vintage"]).tail(1)
    real_time = jobs.gdp_real_time_gap(spark, folder).toPandas()
    both = ends.merge(real_time, on=["code", "vintage"])
    assert len(both) == len(ends) == len(real_time)
    assert (both.date_quarter == both.last_quarter).all()
    assert np.allclose(both.gap_hp_x, both.gap_hp_y, rtol=0, atol=1e-9)
    newest = panel[panel.vintage == panel.groupby("code").vintage.transform("max")]
    final = jobs.gdp_gap_hp(spark, folder).toPandas()
    both = newest.merge(final, on=["code", "date_quarter"])
    assert len(both) == len(newest) == len(final)
    assert np.allclose(both.gap_hp_x, both.gap_hp_y) and np.allclose(both.final_gap_hp, both.gap_hp_y)
