"""Statistical series with vintages: curation, trends, gaps and regression forecasts.

Each vintage republishes the history known at the time, so ``(code, ref_date)``
repeats across vintages. The current table keeps, per code and period, the
mean of the distinct values carried by the latest vintage. Periods are the
first day of the calendar quarter (frequency 'Q') or month ('M').

Trends are fitted per code over the code's whole history, before any join, so
data outside the quarters of a later join still shapes the fit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions import percent_gap, to_month, to_quarter
from macropanel.operators.hp import DEFAULT_LAMBDA, end_weights, hp_filter
from macropanel.operators.latest import latest_value, mean_at_time
from macropanel.operators.panel import add_lags, demean
from macropanel.operators.regression import HAMILTON_LAGS, hamilton_trend, lag_regression

# Catalog name of the GDP series used for output gaps.
GDP_NAME = "GDP at market prices, volume index, seasonally adjusted"
# Series that describe an economy side by side: column name to catalog name.
MACRO_SERIES = {
    "gdp": GDP_NAME,
    "consumption": "Household consumption, volume index, seasonally adjusted",
    "production": "Industrial production, volume index",
    "unemployment": "Unemployment rate",
}
# Persistence of the quasi-difference x - rho * previous x.
QUASI_DIFFERENCE_RHO = 0.84
# Quarters projected ahead by the Hamilton regression (its horizon h).
FORECAST_STEPS = 8

CURRENT_COLUMNS = ["code", "economy", "frequency", "period", "value", "published_at"]


def period_of(frequency: Column, ref_date: Column) -> Column:
    return (F.when(frequency == "Q", to_quarter(ref_date))
            .when(frequency == "M", to_month(ref_date)))


def _with_catalog(points: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select("code", "economy", "frequency")
    return points.join(cat, "code", "left")


def invalid_reason(df: DataFrame) -> Column:
    """Why a series point is unusable, or NULL; needs the catalog columns joined."""
    return (
        F.when(F.col("frequency").isNull() & F.col("economy").isNull(), F.lit("unknown code"))
        .when(F.col("ref_date").isNull(), F.lit("missing ref_date"))
        .when(F.col("value").isNull() | F.isnan("value"), F.lit("missing value"))
        .when(period_of(F.col("frequency"), F.col("ref_date")).isNull(), F.lit("unknown frequency"))
    )


def valid_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid points of catalogued codes, with economy, frequency and period."""
    cat = catalog.select("code", "economy", "frequency")
    return (
        points.join(cat, "code", "inner")
        .where(F.col("ref_date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
        .withColumn("period", period_of(F.col("frequency"), F.col("ref_date")))
        .where(F.col("period").isNotNull())
    )


def quarantined_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = _with_catalog(points, catalog)
    return (
        joined.withColumn("reason", invalid_reason(joined))
        .where(F.col("reason").isNotNull())
        .select(*points.columns, "reason")
    )


def current_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per code and period: latest vintage, mean of its distinct values."""
    valid = valid_points(points, catalog)
    return latest_value(valid, ["code", "economy", "frequency", "period"], "published_at",
                        "value").select(*CURRENT_COLUMNS)


def gdp_codes(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("name") == GDP_NAME).select("code", "economy")


def hp_trend(current: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """HP trend and cycle of every code over its whole history."""
    trend = hp_filter(current, ["code"], "period", ["value"], lam, ["trend"])
    return trend.withColumn("cycle", F.col("value") - F.col("trend"))


def hamilton(current: DataFrame) -> DataFrame:
    """Hamilton regression trend and cycle of every quarterly code."""
    quarterly = current.where(F.col("frequency") == "Q").select("code", "period", "value")
    trend = hamilton_trend(quarterly, ["code"], "period", "value")
    return trend.withColumn("cycle", F.col("value") - F.col("trend"))


def ols_lag_fit(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Coefficients of each GDP code's level on an intercept and lags 8 to 11."""
    gdp = current.join(gdp_codes(catalog).select("code"), "code", "left_semi")
    _, coefs = lag_regression(gdp.select("code", "period", "value"), ["code"], "period", "value")
    return coefs.select(
        "code", F.col("n_obs").cast("int").alias("n_obs"), "intercept",
        *[F.col(f"b_lag{n}").alias(f"b{n}") for n in HAMILTON_LAGS], "r2")


def gdp_gap_hp(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Output gap of each GDP code from its HP trend, in percent of trend."""
    gdp = current.join(gdp_codes(catalog).select("code"), "code", "left_semi")
    trend = hp_filter(gdp, ["code"], "period", ["value"], trend_names=["trend"], keep=["economy"])
    return trend.select(
        "code", "economy", F.col("period").alias("date_quarter"), F.col("value").alias("gdp"),
        "trend", percent_gap("value", "trend").alias("gap_hp"))


def gdp_gap_hamilton(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Output gap of each GDP code from its Hamilton trend, in percent of trend."""
    gdp = current.join(gdp_codes(catalog).select("code"), "code", "left_semi")
    trend = hamilton_trend(gdp.select("code", "economy", "period", "value"), ["code"], "period",
                           "value")
    return trend.select(
        "code", "economy", F.col("period").alias("date_quarter"), F.col("value").alias("gdp"),
        "trend", percent_gap("value", "trend").alias("gap_hamilton"))


def lag_matrix(current: DataFrame) -> DataFrame:
    """Values 8 to 11 rows back for every quarterly code."""
    quarterly = current.where(F.col("frequency") == "Q").select("code", "period", "value")
    return add_lags(quarterly, ["code"], "period", "value", HAMILTON_LAGS)


def quasi_differences(current: DataFrame, rho: float = QUASI_DIFFERENCE_RHO) -> DataFrame:
    """Previous value and value - rho * previous value, per code."""
    w = Window.partitionBy("code").orderBy("period")
    prev = F.lag("value").over(w)
    return current.select("code", "period", "value", prev.alias("prev_value"),
                          (F.col("value") - F.lit(rho) * prev).alias("qdiff"))


def demeaned(current: DataFrame) -> DataFrame:
    return demean(current.select("code", "period", "value"), ["code"], "value")


def monthly_to_quarterly(current: DataFrame) -> DataFrame:
    """Quarterly mean of each monthly code, with the number of months present."""
    return (
        current.where(F.col("frequency") == "M")
        .groupBy("code", to_quarter("period").alias("date_quarter"))
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).cast("int").alias("months"))
    )


def aligned_series(points: DataFrame, catalog: DataFrame,
                   request: Mapping[str, str] = MACRO_SERIES) -> DataFrame:
    """The requested series of each economy as columns, one row per quarter that any of them has.

    ``request`` maps a column name to the series' name in the catalog; of
    several codes with one name the smallest counts. Monthly series come as
    quarterly means. Only points of requested codes are read further. One
    aggregate by economy and quarter puts the columns side by side, so no
    series loses a quarter that another lacks.
    """
    label = F.create_map(*[F.lit(x) for column, name in request.items() for x in (name, column)])
    chosen = (
        catalog.where(F.col("name").isin(*request.values()))
        .groupBy("economy", "name").agg(F.min("code").alias("code"))
        .select("code", label[F.col("name")].alias("_label"))
    )
    current = current_points(points.join(chosen.select("code"), "code", "left_semi"), catalog)
    return (
        current.join(chosen, "code")
        .groupBy("economy", to_quarter("period").alias("date_quarter"))
        .agg(*[F.avg(F.when(F.col("_label") == column, F.col("value"))).alias(column)
               for column in request])
    )


def missing_quarters(current: DataFrame) -> DataFrame:
    """Calendar quarters without a row strictly inside each quarterly code's span."""
    w = Window.partitionBy("code").orderBy("period")
    quarterly = current.where(F.col("frequency") == "Q").select("code", "economy", "period")
    steps = quarterly.withColumn("_next", F.lead("period").over(w)).where(
        F.add_months("period", 3) < F.col("_next"))
    return steps.select(
        "code", "economy",
        F.explode(F.sequence(F.add_months("period", 3), F.add_months("_next", -3),
                             F.expr("INTERVAL 3 MONTHS"))).alias("date_quarter"))


def vintage_revisions(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """First-published versus latest value of every code and period."""
    per_vintage = mean_at_time(valid_points(points, catalog), ["code", "period"], "published_at",
                               "value", "_v")
    return (
        per_vintage.groupBy("code", "period")
        .agg(F.min("published_at").alias("first_published"),
             F.max("published_at").alias("latest_published"),
             F.min_by("_v", "published_at").alias("first_value"),
             F.max_by("_v", "published_at").alias("latest_value"),
             F.count(F.lit(1)).alias("vintages"))
        .withColumn("revision", F.col("latest_value") - F.col("first_value"))
    )


def _snapshots(points: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """GDP data as each vintage showed them, and the vintages: (code, period, value, _vno), (code, vintage, _vno, _nv).

    The data as of vintage v holds, per quarter, the value of the latest
    vintage not after v. Each (period, vintage value) is valid from its
    vintage until the next vintage that restates that period; the vintages of
    the code are numbered, and each value is expanded over the vintage numbers
    where it is current. This builds every as-of snapshot with equi-joins and
    an explode, without comparing all vintage pairs.
    """
    valid = valid_points(points, catalog).join(gdp_codes(catalog).select("code"), "code",
                                               "left_semi")
    per_vintage = mean_at_time(valid, ["code", "period"], "published_at", "value", "value")
    vintages = (
        per_vintage.select("code", F.col("published_at").alias("vintage")).distinct()
        .withColumn("_vno", F.row_number().over(Window.partitionBy("code").orderBy("vintage")))
        .withColumn("_nv", F.count(F.lit(1)).over(Window.partitionBy("code")))
    )
    restated = per_vintage.withColumn(
        "_next", F.lead("published_at").over(Window.partitionBy("code", "period").orderBy("published_at")))
    start = vintages.withColumnRenamed("vintage", "published_at")
    stop = vintages.select("code", F.col("vintage").alias("_next"), F.col("_vno").alias("_next_vno"))
    spans = (
        restated.join(start, ["code", "published_at"])
        .join(stop, ["code", "_next"], "left")
        .withColumn("_last", F.coalesce(F.col("_next_vno") - 1, F.col("_nv")))
    )
    return spans.select(
        "code", "period", "value",
        F.explode(F.sequence(F.col("_vno"), F.col("_last"))).alias("_vno")), vintages


def real_time_gdp_gap(points: DataFrame, catalog: DataFrame,
                      lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """End-of-sample HP gap of each GDP code as each of its vintages showed it.

    Only the trend's last value is needed, which is a weighted sum of the
    vintage's values; the weights follow from its length and are joined to it.
    """
    snapshots, vintages = _snapshots(points, catalog)
    vintage = Window.partitionBy("code", "_vno")
    placed = snapshots.withColumns({
        "n": F.count(F.lit(1)).over(vintage).cast("int"),
        "from_end": F.row_number().over(vintage.orderBy(F.col("period").desc())) - 1})
    # No series is longer than the span of quarters, of which there are a few hundred.
    span = points.agg((F.year(F.max("ref_date")) - F.year(F.min("ref_date")) + 1) * 4).first()[0] or 0
    weights = F.broadcast(end_weights(points.sparkSession, span, lam))
    ends = placed.join(weights, ["n", "from_end"]).groupBy("code", "_vno").agg(
        F.max("period").alias("last_quarter"), F.max_by("value", "period").alias("gdp"),
        F.sum(F.col("weight") * F.col("value")).alias("trend"))
    return ends.join(vintages, ["code", "_vno"]).select(
        "code", "vintage", "last_quarter", "gdp", "trend", percent_gap("gdp", "trend").alias("gap_hp"))


def gdp_gap_by_vintage(points: DataFrame, catalog: DataFrame,
                       lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """HP gap of every quarter as each GDP vintage showed it, beside the newest vintage's.

    The difference between both is how far the gap was revised later, by new
    data and by the trend's end moving on.
    """
    snapshots, vintages = _snapshots(points, catalog)
    trend = hp_filter(snapshots, ["code", "_vno"], "period", ["value"], lam, ["trend"])
    gaps = (trend.join(vintages, ["code", "_vno"]).join(gdp_codes(catalog), "code")
            .withColumn("gap_hp", percent_gap("value", "trend")))
    final = F.max(F.when(F.col("_vno") == F.col("_nv"), F.col("gap_hp")))
    return gaps.select(
        "code", "economy", "vintage", F.col("period").alias("date_quarter"), F.col("value").alias("gdp"),
        "trend", "gap_hp", final.over(Window.partitionBy("code", "period")).alias("final_gap_hp"))


def hamilton_forecast(current: DataFrame, catalog: DataFrame,
                      steps: int = FORECAST_STEPS) -> DataFrame:
    """GDP projections 1 to ``steps`` quarters ahead from each code's Hamilton fit.

    Step k uses the observed rows n + k - 8 ... n + k - 11, all among the last
    eleven rows, which are gathered per code as a fixed-size array.
    """
    fit = ols_lag_fit(current, catalog)
    gdp = current.join(fit.select("code"), "code", "left_semi")
    from_end = F.row_number().over(Window.partitionBy("code").orderBy(F.col("period").desc())) - 1
    tail = (
        gdp.withColumn("_e", from_end).where(F.col("_e") <= max(HAMILTON_LAGS) - 1)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list(F.struct("_e", "value"))).alias("_tail"),
             F.max("period").alias("_last"))
    )
    k = F.col("step")

    def back(lag: int) -> Column:
        # y[n + k - lag] sits (lag - k) rows from the end; arrays are 1-based.
        return F.element_at("_tail", F.lit(lag) - k + 1)["value"]

    forecast = F.col("intercept")
    for lag in HAMILTON_LAGS:
        forecast = forecast + F.col(f"b{lag}") * back(lag)
    return (
        tail.join(fit, "code")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .select("code", "step",
                F.add_months("_last", k * 3).alias("date_quarter"),
                forecast.alias("forecast"))
    )
