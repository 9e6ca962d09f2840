"""Neutral-rate inputs as they were known at several past dates, side by side.

A backtest needs every estimate once per date of knowledge. No estimate looks
beyond its own economy, so each date gets economies and series of its own: the
number of the date becomes part of the economy's name and of the series' code.
All estimates then come from one plan, which keeps the dates apart by itself,
and :func:`by_vintage` reads the date back from the names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.latest import current_at
from macropanel.plans import series, survey
from macropanel.plans.neutral import REPORT_COLUMNS

# The starts of eight quarters at which the published results are looked back on.
QUARTER_STARTS = [dt.date(2024 + q // 4, q % 4 * 3 + 1, 1) for q in range(1, 9)]


def _micros(vintages: Sequence[dt.date]) -> list[int]:
    return [int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
            for v in vintages]


def _economy_at(cut: Column, economy: str) -> Column:
    return F.concat(cut.cast("string"), F.lit(":"), economy)


def _code_at(cut: Column, vintages: Sequence[dt.date]) -> Column:
    """A code per date; codes stay below the largest number divided by the number of dates."""
    return F.col("code") * len(vintages) + cut


def _at_every(df: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    return df.withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(len(vintages) - 1))))


def known_forecasts(raw: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Survey rows behind the expected real rates, as current before each date."""
    used = survey.valid_rows(survey.horizon_filter(raw.select(*survey.SURVEY_COLUMNS)))
    known = current_at(used.select(*survey.SURVEY_COLUMNS), survey.NATURAL_KEY,
                       F.unix_micros("ingested_at"), _micros(vintages))
    return known.withColumn("economy", _economy_at(F.col("cut"), "economy")).drop("cut")


def known_points(points: DataFrame, catalog: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """GDP points as current before each date."""
    gdp = catalog.where(F.col("name") == series.GDP_NAME)
    known = current_at(series.valid_points(points, gdp), ["code", "period"],
                       F.unix_micros("published_at"), _micros(vintages))
    return known.select(_code_at(F.col("cut"), vintages).alias("code"), "ref_date", "value", "published_at")


def catalog_at_every(catalog: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    gdp = _at_every(catalog.where(F.col("name") == series.GDP_NAME), vintages)
    return gdp.withColumns({"economy": _economy_at(F.col("cut"), "economy"),
                            "code": _code_at(F.col("cut"), vintages)}).drop("cut")


def official_gaps_at_every(official: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """The official gaps, which count whole at every date."""
    return _at_every(official, vintages).withColumn("economy", _economy_at(F.col("cut"), "economy")).drop("cut")


def known_yields(yields: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Quarterly yields of the quarters before each date, which has to start a quarter."""
    if any(v.day != 1 or v.month % 3 != 1 for v in vintages):
        raise ValueError("a vintage must be the first day of a quarter")
    starts = F.array(*[F.lit(v) for v in vintages])
    known = _at_every(yields, vintages).where(F.col("date_quarter") < F.get(starts, F.col("cut")))
    return known.withColumn("issuer", _economy_at(F.col("cut"), "issuer")).drop("cut")


def by_vintage(results: DataFrame, vintages: Sequence[dt.date]) -> DataFrame:
    """Results with the date of knowledge as a column, and economies and codes under their own names."""
    cut = F.substring_index("economy", ":", 1).cast("int")
    dates = F.array(*[F.lit(v) for v in vintages])
    return results.select(
        F.get(dates, cut).alias("vintage"), *REPORT_COLUMNS[:2],
        F.regexp_replace("economy", "^[0-9]+:", "").alias("economy"),
        F.expr(f"(gdp_code - pmod(gdp_code, {len(vintages)})) div {len(vintages)}").alias("gdp_code"),
        *REPORT_COLUMNS[4:])
