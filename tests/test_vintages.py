"""Estimates as of past dates against one run per date on what was known then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from data_folder import tables
from macropanel import jobs
from macropanel.functions import day_first_date
from macropanel.operators.latest import current_at
from macropanel.plans.vintages import QUARTER_STARTS, known_yields
from macropanel.sources.tables import read_table

DATES = [dt.date(2021, 1, 1), dt.date(2024, 7, 1), dt.date(2026, 1, 1)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_equals_a_run_on_what_was_known(spark, dataset):
    folder = tables(dataset)
    got = jobs.neutral_rate_vintages(spark, folder, DATES).checkpoint()
    survey, points, catalog, cells, quotes = (read_table(spark, folder, t) for t in (
        "survey_forecasts", "series_points", "series_catalog", "gap_sheet_cells", "bond_quotes"))
    for v in DATES:
        start = F.lit(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc))
        want = jobs.neutral_estimates(
            spark, survey.where(F.col("ingested_at") < start), points.where(F.col("published_at") < start),
            catalog, cells, quotes.where(day_first_date("base_date") < F.lit(v)))
        columns, rows = spark_rows(want)
        assert rows
        assert_same_rows(spark_rows(got.where(F.col("vintage") == F.lit(v)).select(*columns))[1], rows, columns)


def test_rows_current_at_each_cut(spark):
    rows = [("a", 1, "old"), ("a", 1, "old"), ("a", 5, "new"), ("a", 5, "tie"), ("a", 4, "hidden"), ("b", 30, "late"),
            ("c", 10, "on the cut")]
    got = current_at(spark.createDataFrame(rows, "k string, t long, v string"), ["k"], F.col("t"), [3, 10, 20])
    assert sorted((r["cut"], r["v"]) for r in got.collect()) == [
        (0, "old"), (1, "new"), (1, "tie"), (2, "new"), (2, "on the cut"), (2, "tie")]


def test_dates_start_quarters(spark):
    assert QUARTER_STARTS[0] == dt.date(2024, 4, 1) and QUARTER_STARTS[-1] == dt.date(2026, 1, 1)
    yields = spark.createDataFrame([], "issuer string, date_quarter date")
    with pytest.raises(ValueError):
        known_yields(yields, [dt.date(2024, 2, 1)])
