"""Neutral-rate results against brute-force pandas versions built from their inputs."""

import numpy as np
import pandas as pd
import pytest

from data_folder import tables
from compare import assert_same_rows, duckdb_views, spark_rows
from macropanel import jobs, session
from macropanel.plans import gaps_sql, series_sql, survey_sql
from macropanel.sources.tables import SCHEMAS
from test_estimators import hamilton_dense, hp_dense

GDP = "GDP at market prices, volume index, seasonally adjusted"


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.01")


def pdf(df):
    out = df.toPandas()
    for c in out.columns:
        if c in ("date_quarter", "month", "period"):
            out[c] = pd.to_datetime(out[c])
    return out


def brute_output_gaps(folder):
    con = duckdb_views(folder)
    official = con.sql(gaps_sql.OFFICIAL_GAPS_SQL).df()
    official = official[official.report == "202306"]
    cur = con.sql(series_sql.CURRENT_SERIES_POINTS_SQL).df()
    catalog = con.sql("SELECT code, economy FROM series_catalog WHERE name = "
                      f"'{GDP}'").df()
    est = []
    for code, g in cur[cur.code.isin(catalog.code)].groupby("code"):
        g = g.sort_values("period")
        y = g["value"].to_numpy()
        ham, _ = hamilton_dense(y)
        est.append(pd.DataFrame({"gdp_code": code, "date_quarter": pd.to_datetime(g["period"]),
                                 "gap_hp": (y / hp_dense(y) - 1) * 100,
                                 "gap_hamilton": (y / ham - 1) * 100}))
    est = pd.concat(est)
    base = official.rename(columns={"gap": "gap_official"})[["economy", "date_quarter",
                                                             "gap_official"]]
    base["date_quarter"] = pd.to_datetime(base["date_quarter"])
    out = base.merge(catalog.rename(columns={"code": "gdp_code"}), on="economy", how="left")
    return out.merge(est, on=["gdp_code", "date_quarter"], how="left")


def test_output_gaps_and_panel(spark, folder):
    want = brute_output_gaps(folder)
    got = pdf(jobs.output_gaps(spark, folder))
    assert len(got) == len(want)
    m = got.merge(want, on=["economy", "gdp_code", "date_quarter"], suffixes=("", "_w"))
    assert len(m) == len(want)
    for c in ("gap_official", "gap_hp", "gap_hamilton"):
        assert np.allclose(m[c].astype(float), m[f"{c}_w"].astype(float), atol=1e-6,
                           equal_nan=True)
    er = duckdb_views(folder).sql(survey_sql.EXPECTED_REAL_RATE_SQL).df()
    r4 = er[er.horizon == 4].rename(columns={"real_rate": "survey_4y"})
    r4["date_quarter"] = pd.to_datetime(r4["date_quarter"])
    panel = r4.merge(want, on=["economy", "date_quarter"]).dropna(
        subset=["survey_4y", "gap_official", "gap_hp", "gap_hamilton"])
    got_panel = pdf(jobs.rate_gap_panel(spark, folder))
    assert len(got_panel) == len(panel) and len(panel) > 0


def test_high_low_frequency_and_grid(spark, folder):
    panel = pdf(jobs.rate_gap_panel(spark, folder))
    hf = pdf(jobs.neutral_high_frequency(spark, folder))
    lf = pdf(jobs.neutral_low_frequency(spark, folder))
    grid = pdf(jobs.gap_implied_rate_grid(spark, folder))
    keys = ["survey_id", "economy", "gdp_code"]
    gaps = ["gap_official", "gap_hp", "gap_hamilton"]
    want_hf, want_lf = [], []
    for key, g in panel.groupby(keys):
        g = g.sort_values("date_quarter").reset_index(drop=True)
        wide = pd.DataFrame({"date_quarter": g["date_quarter"], "survey_4y": g["survey_4y"]})
        for gap in gaps:
            wide[gap] = g["survey_4y"] + (g[gap] - 0.84 * g[gap].shift(1)) / 0.75
        for c in [*gaps, "survey_4y"]:
            want_hf += [(*key, q, c, v) for q, v in zip(wide["date_quarter"], wide[c])]
        done = wide.dropna()
        for c in [*gaps, "survey_4y"]:
            trend = hp_dense(done[c].to_numpy())
            want_lf += [(*key, q, c, v) for q, v in zip(done["date_quarter"], trend)]
    cols = [*keys, "date_quarter", "proxy", "values"]
    for got, want in ((hf, want_hf), (lf, want_lf)):
        want = pd.DataFrame(want, columns=cols)
        m = got.merge(want, on=cols[:-1], suffixes=("", "_w"))
        assert len(got) == len(want) == len(m)
        assert np.allclose(m["values"].astype(float), m["values_w"].astype(float), atol=1e-7,
                           equal_nan=True)
    assert len(grid) == 9 * len(hf) * 3 // 4
    law = grid[(grid.rho == 0.84) & (grid.sensitivity == 0.75)].drop(columns=["rho", "sensitivity"])
    m = law.merge(hf, on=cols[:-1], suffixes=("", "_hf"))
    assert len(m) == len(law)
    assert np.allclose(m["values"].astype(float), m["values_hf"].astype(float), equal_nan=True)


def test_report_and_derived_tables(spark, folder):
    report = jobs.neutral_rate_report(spark, folder)
    parts = [jobs.neutral_survey(spark, folder), jobs.neutral_high_frequency(spark, folder),
             jobs.neutral_low_frequency(spark, folder), jobs.neutral_term_premium(spark, folder),
             jobs.neutral_long_bond(spark, folder)]
    assert report.count() == sum(p.count() for p in parts)
    rep = report.toPandas()
    assert set(rep.result) == {"survey", "high_frequency", "low_frequency", "term_premium",
                               "long_bond"}
    results = jobs.neutral_results(spark, folder)
    columns, got = spark_rows(report)
    _, want = spark_rows(results.select(*columns))
    assert_same_rows(got, want, columns)

    series = ["result", "survey_id", "economy", "gdp_code", "proxy"]
    rep["date_quarter"] = pd.to_datetime(rep["date_quarter"])
    filled = rep.fillna({"survey_id": -1, "gdp_code": -1})
    changes = pdf(jobs.neutral_rate_changes(spark, folder)).fillna({"survey_id": -1,
                                                                    "gdp_code": -1})
    assert len(changes) == len(rep)
    chk = filled.sort_values([*series, "date_quarter"]).copy()
    chk["change_w"] = chk.groupby(series)["values"].diff()
    m = changes.merge(chk, on=[*series, "date_quarter"])
    assert np.allclose(m["change"].astype(float), m["change_w"].astype(float), equal_nan=True)

    nonnull = filled.dropna(subset=["values"])
    rng = pdf(jobs.neutral_rate_range(spark, folder)).set_index(["economy", "date_quarter"])
    want = nonnull.groupby(["economy", "date_quarter"])["values"].agg(["count", "min", "max",
                                                                       "mean"])
    assert len(rng) == len(want)
    j = rng.join(want)
    assert (j["estimates"] == j["count"]).all()
    assert np.allclose(j["mid"], j["mean"]) and np.allclose(j["low"], j["min"])

    latest = pdf(jobs.neutral_rate_latest(spark, folder)).fillna({"survey_id": -1,
                                                                  "gdp_code": -1})
    last = nonnull.sort_values("date_quarter").groupby(series).tail(1)
    m = latest.merge(last, on=series, suffixes=("", "_w"))
    assert len(m) == len(latest) == len(last)
    assert (m["date_quarter"] == m["date_quarter_w"]).all()
    assert np.allclose(m["values"], m["values_w"])


def test_gap_agreement_and_persistence(spark, folder):
    gaps = pdf(jobs.output_gaps(spark, folder))
    agree = pdf(jobs.gap_agreement(spark, folder))
    fit = pdf(jobs.gap_persistence_fit(spark, folder))
    full = gaps.dropna(subset=["gap_official", "gap_hp", "gap_hamilton"])
    for (eco, code), g in full.groupby(["economy", "gdp_code"]):
        row = agree[(agree.economy == eco) & (agree.gdp_code == code)].iloc[0]
        assert row["quarters"] == len(g)
        assert np.isclose(row["mad_hp"], (g.gap_official - g.gap_hp).abs().mean())
        assert np.isclose(row["corr_hp"], np.corrcoef(g.gap_official, g.gap_hp)[0, 1])
    for (eco, code), g in gaps.groupby(["economy", "gdp_code"]):
        for measure, col in (("official", "gap_official"), ("hp", "gap_hp"),
                             ("hamilton", "gap_hamilton")):
            s = g.sort_values("date_quarter")[col].dropna().to_numpy()
            row = fit[(fit.economy == eco) & (fit.gdp_code == code) & (fit.measure == measure)]
            if len(s) < 2:
                assert row.empty
                continue
            slope, intercept = np.polyfit(s[:-1], s[1:], 1)
            assert row["pairs"].iloc[0] == len(s) - 1
            assert np.isclose(row["rho"].iloc[0], slope) and np.isclose(row["intercept"].iloc[0],
                                                                       intercept)


def test_policy_stance_matches_its_inputs(spark, folder):
    got = pdf(jobs.policy_stance(spark, folder))
    curve = pdf(jobs.real_rate_term_structure(spark, folder))
    now = curve[(curve.calc_base == 0) & (curve.horizon == 0)]
    proxies = pdf(jobs.neutral_survey(spark, folder)).pivot(
        index=["survey_id", "economy", "date_quarter"], columns="proxy",
        values="values").reset_index()
    want = now.merge(proxies, on=["survey_id", "economy", "date_quarter"])
    assert len(got) == len(want) > 0
    m = got.merge(want, on=["survey_id", "economy", "date_quarter"])
    assert np.allclose(m["stance_4y"], m["real_rate"] - m["survey_4y"])
    assert np.allclose(m["stance_1y_hp"], m["real_rate"] - m["survey_1y_hp"])


def test_estimates_are_shuffled_into_more_partitions_for_more_rows(spark, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    points = spark.createDataFrame([(1, None, None, None)] * 50, SCHEMAS["series_points"])
    monkeypatch.setattr(session, "ROWS_A_PARTITION", 2)
    monkeypatch.setattr(jobs, "_estimates", lambda spark, *inputs: spark.conf.get(setting, None))
    seen = jobs.neutral_estimates(spark, empty["survey_forecasts"], points, empty["series_catalog"],
                                  empty["gap_sheet_cells"], empty["bond_quotes"])
    assert seen == "25" and spark.conf.get(setting, None) is None
