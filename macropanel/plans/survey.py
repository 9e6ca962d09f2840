"""Market-survey forecasts: curation, monthly and quarterly means, expected real rates.

The raw feed repeats rows and revises them later under the same natural key.
The current table keeps, per natural key, the valid rows with the greatest
``ingested_at``; invalid rows are quarantined and never supersede anything.

The survey-implied real policy rate follows a fixed order: monthly mean of
each indicator's median forecast, then the exact Fisher relation per month,
then an unweighted mean of the months of each quarter. Fisher is non-linear
and months weigh equally, so the steps cannot be merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions import (
    fisher_real_rate,
    nan_to_null,
    to_month,
    to_quarter,
    utc_date,
    year_text_is,
)
from macropanel.operators.latest import latest_distinct_rows

NATURAL_KEY = ["survey_id", "economy", "indicator", "indicator_detail", "obs_date",
               "target_year", "calc_base"]
SURVEY_COLUMNS = [*NATURAL_KEY[:7], "mean", "median", "std_dev", "min_value", "max_value",
                  "respondents", "ingested_at"]
# Order of the curated table's columns.
CURRENT_COLUMNS = ["survey_id", "economy", "indicator", "indicator_detail", "obs_date",
                   "target_year", "calc_base", "mean", "median", "std_dev", "min_value",
                   "max_value", "respondents", "ingested_at", "horizon"]
SERIES_KEY = ["survey_id", "economy", "indicator", "indicator_detail", "target_year", "calc_base"]

CPI = "CPI"
POLICY_RATE = "Policy rate"
# The eight indicator labels of the survey feed, exactly as published.
INDICATORS = ["CPI", "Policy rate", "GDP growth", "FX rate", "Wholesale prices",
              "Trade balance", "Primary balance", "Administered prices"]
# Horizons (calendar years ahead) of the survey proxies of the neutral rate.
PROXY_HORIZONS = (1, 4)
# Days after the survey day beyond which a delivered row counts as late.
LATE_AFTER_DAYS = 30


def invalid_reason(df: DataFrame) -> Column:
    """Why a raw survey row is unusable, or NULL when it is valid."""
    return (
        F.when(F.col("obs_date").isNull(), F.lit("missing obs_date"))
        .when(F.col("calc_base").isNull(), F.lit("missing calc_base"))
        .when(~F.coalesce(F.col("target_year").rlike(r"^[0-9]{4}$"), F.lit(False)),
              F.lit("target_year is not four digits"))
        .when(F.col("median").isNull() | F.isnan("median"), F.lit("missing median"))
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    return raw.where(invalid_reason(raw).isNull())


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows failing validation, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", invalid_reason(raw)).where(F.col("reason").isNotNull())


def horizon_of(df: DataFrame) -> Column:
    """Calendar years between the survey day and the target year."""
    return (F.col("target_year").try_cast("int") - F.year("obs_date")).cast("int")


def current_forecasts(raw: DataFrame) -> DataFrame:
    """The curated survey table: valid rows, latest revision per natural key.

    Identical repeats appear once; distinct rows tying on the latest
    ``ingested_at`` are all kept. Adds ``horizon``.
    """
    current = latest_distinct_rows(valid_rows(raw.select(*SURVEY_COLUMNS)), NATURAL_KEY,
                                   "ingested_at")
    return current.withColumn("horizon", horizon_of(current)).select(*CURRENT_COLUMNS)


def horizon_filter(raw: DataFrame, horizons: Sequence[int] = PROXY_HORIZONS,
                   calc_bases: Sequence[int] = (0,)) -> DataFrame:
    """Raw CPI and policy-rate rows whose target is ``h`` calendar years ahead.

    Keeps repeats, revisions and missing medians; adds ``horizon``.
    """
    h = horizon_of(raw)
    return (
        raw.where(F.col("indicator").isin(CPI, POLICY_RATE)
                  & F.col("calc_base").isin(*calc_bases)
                  & F.col("obs_date").isNotNull())
        .withColumn("horizon", h)
        .where(F.col("horizon").isin(*horizons)
               & year_text_is("target_year", "obs_date", F.col("horizon")))
    )


def monthly_mean(current: DataFrame) -> DataFrame:
    """Mean median forecast per survey series and month, with its row count."""
    return (
        current.withColumn("month", to_month("obs_date"))
        .groupBy(*SERIES_KEY, "month")
        .agg(F.avg("median").alias("median_mean"), F.count(F.lit(1)).alias("rows"))
        .select(*SERIES_KEY, "month", "median_mean", "rows")
    )


def quarterly_mean(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly means of each quarter, and how many months."""
    return (
        monthly.withColumn("date_quarter", to_quarter("month"))
        .groupBy(*SERIES_KEY, "date_quarter")
        .agg(F.avg("median_mean").alias("value"), F.count(F.lit(1)).cast("int").alias("months"))
        .select(*SERIES_KEY, "date_quarter", "value", "months")
    )


def monthly_real_rate(monthly: DataFrame) -> DataFrame:
    """Monthly Fisher real rate from the CPI and policy-rate monthly means."""
    keys = ["survey_id", "economy", "target_year", "calc_base", "month"]
    pairs = (
        monthly.where(F.col("indicator_detail").isNull()
                      & F.col("indicator").isin(CPI, POLICY_RATE))
        .groupBy(*keys)
        .agg(F.max(F.when(F.col("indicator") == CPI, F.col("median_mean"))).alias("cpi"),
             F.max(F.when(F.col("indicator") == POLICY_RATE, F.col("median_mean"))).alias("policy_rate"),
             F.count(F.when(F.col("indicator") == CPI, 1)).alias("_n_cpi"),
             F.count(F.when(F.col("indicator") == POLICY_RATE, 1)).alias("_n_pol"))
        .where((F.col("_n_cpi") > 0) & (F.col("_n_pol") > 0))
    )
    return pairs.select(*keys, "cpi", "policy_rate",
                        fisher_real_rate("policy_rate", "cpi").alias("real_rate"))


def real_rate_panel(raw: DataFrame, by: Sequence[str], horizons: Sequence[int] = PROXY_HORIZONS,
                    calc_bases: Sequence[int] = (0,)) -> DataFrame:
    """Quarterly survey-implied real policy rate per ``by`` columns and horizon.

    Rows: CPI and policy-rate forecasts on the given calculation windows whose
    target year is exactly the survey year plus ``h``, with a valid median,
    latest revision per natural key. Monthly means per indicator, Fisher per
    month (months lacking either indicator are dropped), then the plain mean of
    the non-null monthly rates of each quarter.
    """
    kept = horizon_filter(raw.select(*SURVEY_COLUMNS), horizons, calc_bases).where(
        F.col("median").isNotNull() & ~F.isnan("median")
    )
    current = latest_distinct_rows(kept, NATURAL_KEY, "ingested_at")
    is_cpi = F.col("indicator") == CPI
    is_pol = F.col("indicator") == POLICY_RATE
    monthly = (
        current.withColumn("month", to_month("obs_date"))
        .groupBy(*by, "horizon", "month")
        .agg(F.avg(F.when(is_cpi, F.col("median"))).alias("cpi"),
             F.avg(F.when(is_pol, F.col("median"))).alias("pol"))
        .where(F.col("cpi").isNotNull() & F.col("pol").isNotNull())
        .withColumn("real_rate", fisher_real_rate("pol", "cpi"))
    )
    return (
        monthly.withColumn("date_quarter", to_quarter("month"))
        .groupBy(*by, "horizon", "date_quarter")
        .agg(F.avg("real_rate").alias("real_rate"))
    )


def expected_real_rate(raw: DataFrame, horizons: Sequence[int] = PROXY_HORIZONS) -> DataFrame:
    """Quarterly real rate one and four calendar years ahead, per survey."""
    return real_rate_panel(raw, ["survey_id", "economy"], horizons).select(
        "survey_id", "economy", "horizon", "date_quarter", "real_rate")


def real_rate_term_structure(raw: DataFrame) -> DataFrame:
    """Quarterly real rate at horizons 0 to 4 on both calculation windows."""
    return real_rate_panel(raw, ["survey_id", "economy", "calc_base"], range(5), (0, 1)).select(
        "survey_id", "economy", "calc_base", "horizon", "date_quarter", "real_rate")


def expected_real_rate_economy(raw: DataFrame, horizons: Sequence[int] = PROXY_HORIZONS) -> DataFrame:
    """Economy-level real rate: monthly means pool the rows of all surveys."""
    return real_rate_panel(raw, ["economy"], horizons).select(
        "economy", "horizon", "date_quarter", "real_rate")


def consensus_by_economy(monthly: DataFrame) -> DataFrame:
    """Cross-survey consensus per economy, indicator, target year and month.

    Each survey's monthly mean weighs once, however many rows it had.
    """
    return (
        monthly.where((F.col("calc_base") == 0) & F.col("indicator_detail").isNull())
        .groupBy("economy", "indicator", "target_year", "month")
        .agg(F.avg("median_mean").alias("consensus"),
             F.count_distinct("survey_id").alias("surveys"),
             (F.max("median_mean") - F.min("median_mean")).alias("spread"))
    )


def dispersion_quarterly(current: DataFrame) -> DataFrame:
    """Forecaster disagreement per survey series and quarter (30-day window)."""
    keys = ["survey_id", "economy", "indicator", "indicator_detail", "target_year"]
    return (
        current.where(F.col("calc_base") == 0)
        .withColumn("date_quarter", to_quarter("obs_date"))
        .groupBy(*keys, "date_quarter")
        .agg(F.avg(nan_to_null("std_dev")).alias("std_mean"),
             (F.max(nan_to_null("max_value")) - F.min(nan_to_null("min_value"))).alias("range"),
             F.avg("respondents").alias("respondents_mean"),
             F.count(F.lit(1)).alias("rows"))
    )


def forecast_revisions(monthly: DataFrame) -> DataFrame:
    """Change of each survey series' monthly mean from its previous month present."""
    keys = ["survey_id", "economy", "indicator", "indicator_detail", "target_year"]
    w = Window.partitionBy(*keys).orderBy("month")
    return (
        monthly.where(F.col("calc_base") == 0)
        .select(*keys, "month", "median_mean",
                F.lag("month").over(w).alias("prev_month"),
                (F.col("median_mean") - F.lag("median_mean").over(w)).alias("change"))
    )


def latest_forecasts(current: DataFrame) -> DataFrame:
    """The current rows on the latest survey day of each survey series."""
    newest = F.max("obs_date").over(Window.partitionBy(*SERIES_KEY))
    return (
        current.withColumn("_newest", newest)
        .where(F.col("obs_date") == F.col("_newest"))
        .select(*SERIES_KEY, "obs_date", "median", "mean", "respondents")
    )


def horizon_coverage(current: DataFrame, horizons: Sequence[int] = range(5)) -> DataFrame:
    """Current CPI and policy-rate rows per survey, window, month and horizon, zeros included.

    A month in which the survey has any current row gives one row per horizon;
    ``covered`` tells where both indicators are there, so that a real rate exists.
    """
    keys = ["survey_id", "economy", "calc_base", "month"]

    def rows_of(indicator: str, h: int) -> Column:
        return F.count(F.when((F.col("indicator") == indicator) & (F.col("horizon") == h), 1))

    months = (
        current.where(F.col("calc_base").isin(0, 1)).withColumn("month", to_month("obs_date"))
        .groupBy(*keys)
        .agg(F.array(*[F.struct(F.lit(h).alias("horizon"), rows_of(CPI, h).alias("cpi_rows"),
                                rows_of(POLICY_RATE, h).alias("policy_rows"))
                       for h in horizons]).alias("_h"))
    )
    return (months.select(*keys, F.inline("_h"))
            .withColumn("covered", (F.col("cpi_rows") > 0) & (F.col("policy_rows") > 0)))


def quality_report(raw: DataFrame) -> DataFrame:
    """Data-quality counts of the raw feed per survey.

    One scan: the raw rows are first reduced to distinct rows with their
    number of copies (a map-side-combined aggregate), and every count follows
    from that table.
    """
    keys = ["survey_id", "economy"]
    raw = raw.select(*SURVEY_COLUMNS)
    counted = raw.groupBy(*SURVEY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    invalid = invalid_reason(counted).isNotNull()
    late = F.datediff(utc_date("ingested_at"), F.col("obs_date")) > LATE_AFTER_DAYS
    odd = ~F.coalesce(F.col("indicator").isin(*INDICATORS), F.lit(False))

    def copies(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("long")

    per_survey = counted.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        copies(invalid).alias("invalid_rows"),
        F.count(F.when(~invalid, 1)).alias("_distinct_valid"),
        copies(odd).alias("odd_labels"),
        copies(late).alias("late_rows"),
        F.min("obs_date").alias("first_obs"),
        F.max("obs_date").alias("last_obs"),
    )
    newest = F.max("ingested_at").over(Window.partitionBy(*NATURAL_KEY))
    current = (
        counted.where(~invalid).withColumn("_newest", newest)
        .where(F.col("ingested_at") == F.col("_newest"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_current"))
    )
    return (
        per_survey.join(current, keys, "left")
        .select(*keys, "rows",
                (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                "invalid_rows",
                (F.col("_distinct_valid") - F.coalesce(F.col("_current"), F.lit(0)))
                .alias("superseded_rows"),
                "odd_labels", "late_rows", "first_obs", "last_obs")
    )
