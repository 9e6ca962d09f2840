"""Hand-built rows for the rules that change answers: horizons, revisions, parsing, lags.

Every row here, including the malformed dates and numbers, is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macropanel.functions import (
    day_first_date,
    decimal_comma_number,
    decimal_number,
    fisher_real_rate,
    percent_gap,
    quarter_cell,
)
from macropanel.plans import bonds, neutral, series, survey
from macropanel.sources.tables import BOND_QUOTES, SERIES_CATALOG, SERIES_POINTS, SURVEY_FORECASTS

UTC = dt.timezone.utc


def ts(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def row(sid, ind, day, target, median, at=None, base=0, detail=None, eco="E1", mean=None):
    day = dt.date.fromisoformat(day) if day else None
    return (sid, eco, ind, detail, day, target, base, mean, median, None, None, None, 10,
            at or ts(day or dt.date(2020, 1, 1)))


def survey_df(spark, rows):
    return spark.createDataFrame(rows, SURVEY_FORECASTS)


def test_scalar_functions(spark):
    df = spark.createDataFrame([(10.0, 3.0, "15/05/2035", "6,15", " -1,5 ", "2020Q1")],
                               "i double, p double, d string, r string, g string, q string")
    r = df.select(fisher_real_rate("i", "p").alias("f"), fisher_real_rate("i", F.lit(-100.0)).alias("z"),
                  percent_gap(F.lit(102.0), F.lit(100.0)).alias("gap"),
                  percent_gap(F.lit(1.0), F.lit(0.0)).alias("gap0"),
                  day_first_date("d").alias("d"), decimal_comma_number("r").alias("r"),
                  decimal_number("g").alias("g"), quarter_cell("q").alias("q")).first()
    assert r.f == pytest.approx(6.796116505) and r.z is None
    assert r.gap == pytest.approx(2.0) and r.gap0 is None
    assert r.d == dt.date(2035, 5, 15) and r.r == 6.15 and r.g == -1.5
    assert r.q == dt.date(2020, 1, 1)
    odd = spark.createDataFrame([("31/02/2023",), ("2023-01-02",), ("1/2/2023",), (None,)], "d string")
    assert all(x.d is None for x in odd.select(day_first_date("d").alias("d")).collect())
    cells = spark.createDataFrame([("43831",), ("2020-05-17 00:00:00",), ("2020Q5",), ("n.a.",)],
                                  "c string")
    got = [x.q for x in cells.select(quarter_cell("c").alias("q")).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 4, 1), None, None]


def test_horizon_is_in_calendar_years(spark):
    rows = [row(1, "CPI", "2022-12-31", "2023", 4.0), row(1, "CPI", "2023-01-01", "2023", 4.0),
            row(1, "CPI", "2022-06-01", " 2023", 4.0), row(1, "CPI", "2022-06-01", "2023.0", 4.0),
            row(1, "cpi", "2022-06-01", "2023", 4.0), row(1, "CPI", "2022-06-01", "2023", 4.0, base=1)]
    got = survey.horizon_filter(survey_df(spark, rows)).collect()
    assert [(r.obs_date, r.horizon) for r in got] == [(dt.date(2022, 12, 31), 1)]


def test_revisions_repeats_and_ties(spark):
    day = dt.date(2022, 3, 10)
    rows = [
        row(1, "CPI", "2022-03-10", "2023", 4.0, ts(day, 1)),
        row(1, "CPI", "2022-03-10", "2023", 5.0, ts(day, 2)),                 # revision wins
        row(1, "CPI", "2022-03-10", "2023", 5.0, ts(day, 2)),                 # identical repeat
        row(1, "Policy rate", "2022-03-10", "2023", 9.0, ts(day, 3)),
        row(1, "Policy rate", "2022-03-10", "2023", 11.0, ts(day, 3), mean=1.0),  # tie, distinct
        row(1, "Policy rate", "2022-03-11", "2023", float("nan"), ts(day, 9)),  # invalid median
        row(1, "CPI", "2022-03-10", "2023", None, ts(day, 5)),                # invalid: no supersede
    ]
    current = survey.current_forecasts(survey_df(spark, rows))
    got = sorted((r.indicator, r.median) for r in current.collect())
    assert got == [("CPI", 5.0), ("Policy rate", 9.0), ("Policy rate", 11.0)]
    rate = survey.expected_real_rate(survey_df(spark, rows)).collect()
    assert len(rate) == 1 and rate[0].horizon == 1
    assert rate[0].real_rate == pytest.approx(((1 + 10 / 100) / (1 + 5 / 100) - 1) * 100)


def test_monthly_then_quarterly_mean_and_missing_indicator(spark):
    rows = [row(1, "CPI", "2022-01-01", "2023", 1.0), row(1, "CPI", "2022-01-03", "2023", 3.0),
            row(1, "CPI", "2022-02-08", "2023", 8.0),
            row(1, "Policy rate", "2022-01-05", "2023", 10.0),
            row(1, "Policy rate", "2022-04-05", "2023", 10.0)]   # April has no CPI: left out
    raw = survey_df(spark, rows)
    quarterly = survey.quarterly_mean(survey.monthly_mean(survey.current_forecasts(raw)))
    cpi = quarterly.where(F.col("indicator") == "CPI").first()
    assert cpi.value == pytest.approx(5.0) and cpi.months == 2
    rate = survey.expected_real_rate(raw).collect()
    assert [r.date_quarter for r in rate] == [dt.date(2022, 1, 1)]
    assert rate[0].real_rate == pytest.approx(((1.10 / 1.02) - 1) * 100)


def test_quality_report_counts(spark):
    day = dt.date(2022, 3, 10)
    rows = [row(1, "CPI", "2022-03-10", "2023", 4.0, ts(day)),
            row(1, "CPI", "2022-03-10", "2023", 4.0, ts(day)),
            row(1, "CPI", "2022-03-10", "2023", 5.0, ts(day + dt.timedelta(days=40))),
            row(1, "cpi", "2022-03-10", "2023.0", 5.0, ts(day)),
            row(1, "CPI", None, "2023", 5.0, ts(day))]
    r = survey.quality_report(survey_df(spark, rows)).first()
    assert (r.rows, r.repeated_rows, r.invalid_rows, r.superseded_rows, r.odd_labels,
            r.late_rows) == (5, 1, 2, 1, 1, 1)


def test_series_points_rules(spark):
    catalog = spark.createDataFrame(
        [(1, "E1", "GDP", "Q", "index"), (2, "E1", "IP", "M", "index")], SERIES_CATALOG)
    t1, t2 = ts(dt.date(2024, 1, 1)), ts(dt.date(2024, 2, 1))
    points = spark.createDataFrame([
        (1, dt.date(2020, 3, 1), 100.0, t1), (1, dt.date(2020, 1, 1), 101.0, t2),
        (1, dt.date(2020, 1, 1), 103.0, t2), (1, dt.date(2020, 1, 1), 103.0, t2),
        (1, dt.date(2020, 4, 1), float("nan"), t2), (1, None, 5.0, t2),
        (9, dt.date(2020, 1, 1), 5.0, t2), (2, dt.date(2020, 5, 17), 7.0, t1),
    ], SERIES_POINTS)
    cur = {(r.code, r.period): r.value for r in series.current_points(points, catalog).collect()}
    assert cur == {(1, dt.date(2020, 1, 1)): 102.0, (2, dt.date(2020, 5, 1)): 7.0}
    bad = series.quarantined_points(points, catalog).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in bad} == {"missing value": 1, "missing ref_date": 1,
                                                   "unknown code": 1}


def test_bond_parsing_and_filters(spark):
    raw = spark.createDataFrame([
        ("X", "I", "15/05/2035", "02/01/2023", "6,15", None, "1,0", "1,0", "1,0"),
        ("X", "I", "15/05/2035", "02/01/2023", "6,15", None, "1,0", "1,0", "1,0"),
        ("X", "I", "15/05/2035", "31/02/2023", "6,15", None, "1,0", "1,0", "1,0"),
        ("X", "I", "15/05/2035", "2023-01-03", "6,15", None, "1,0", "1,0", "1,0"),
        ("Inflation-Linked Semiannual ", "I", "15/05/2035", "03/01/2023", "6,00", "6,1", None,
         None, None),
    ], BOND_QUOTES)
    typed = bonds.typed_quotes(raw).collect()
    assert len(typed) == 2
    x = [r for r in typed if r.bond_type == "X"][0]
    assert (x.maturity_date, x.base_date, x.buy_rate) == (dt.date(2035, 5, 15), dt.date(2023, 1, 2), 6.15)
    assert bonds.quarantined_quotes(raw).count() == 2
    assert bonds.proxy_yields(raw).count() == 0   # trailing space and unknown type excluded


def test_gap_implied_rate_and_premium(spark):
    panel = spark.createDataFrame(
        [(1, "E", 7, dt.date(2020, 1, 1), 4.0, 1.0, 1.0, 1.0),
         (1, "E", 7, dt.date(2020, 7, 1), 4.0, 1.5, 1.5, 1.5)],
        "survey_id long, economy string, gdp_code long, date_quarter date, survey_4y double, "
        "gap_official double, gap_hp double, gap_hamilton double")
    wide = neutral.high_frequency_wide(panel).orderBy("date_quarter").collect()
    assert wide[0].rate_gap_official is None
    assert wide[1].rate_gap_official == pytest.approx(4.88)
    expected = spark.createDataFrame(
        [(1, "E", 4, dt.date(2020, q, 1), r) for q, r in ((1, 4.0), (4, 4.0), (7, 7.0))],
        "survey_id long, economy string, horizon int, date_quarter date, real_rate double")
    yields = spark.createDataFrame(
        [("E", m, dt.date(2020, q, 1), y) for m in (2035, 2045) for q, y in ((1, 6.0), (4, 7.0), (7, 8.0))],
        "issuer string, maturity_year int, date_quarter date, bid_yield double")
    got = neutral.term_premium(expected, yields).where(F.col("proxy") == "bond_2035") \
        .orderBy("date_quarter").collect()
    assert [r["values"] for r in got] == pytest.approx([4.0, 5.0, 6.0])
