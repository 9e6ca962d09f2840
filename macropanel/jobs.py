"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the raw tables with their declared schemas and returns a lazy
DataFrame of its result. Jobs that publish tables (the loaders and the result
table) also take an output folder, by default a fresh one under the session's
shared work folder. Run again in the same folder, they write the tables anew
beside the earlier ones and return the new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.hp import hp_filter
from macropanel.plans import bonds, gaps, neutral, series, survey, vintages
from macropanel.session import new_run_folder, shared_folder, shuffles_sized_for
from macropanel.sources.sinks import write_new_table, write_run
from macropanel.sources.tables import Tables

# ---------------------------------------------------------------- survey


def load_survey_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the survey feed: write the current table and the quarantined rows."""
    raw = Tables(spark, tables_dir).survey_forecasts
    out = out_dir or new_run_folder(spark, "load_survey_forecasts")
    write_new_table(survey.quarantined_rows(raw), f"{out}/quarantine")
    with shuffles_sized_for(spark, raw.count()):
        current = write_new_table(survey.current_forecasts(raw), f"{out}/current")
    return current.select(*survey.CURRENT_COLUMNS)


def survey_horizon_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).survey_forecasts
    return survey.horizon_filter(raw).select(
        "survey_id", "economy", "indicator", "obs_date", "target_year", "median", "ingested_at",
        "horizon")


def _current_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.current_forecasts(Tables(spark, tables_dir).survey_forecasts)


def survey_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.monthly_mean(_current_survey(spark, tables_dir))


def survey_quarterly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.quarterly_mean(survey.monthly_mean(_current_survey(spark, tables_dir)))


def survey_monthly_real_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.monthly_real_rate(survey.monthly_mean(_current_survey(spark, tables_dir)))


def expected_real_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.expected_real_rate(Tables(spark, tables_dir).survey_forecasts)


def real_rate_term_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.real_rate_term_structure(Tables(spark, tables_dir).survey_forecasts)


def expected_real_rate_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.expected_real_rate_economy(Tables(spark, tables_dir).survey_forecasts)


def survey_consensus_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.consensus_by_economy(survey.monthly_mean(_current_survey(spark, tables_dir)))


def survey_dispersion_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.dispersion_quarterly(_current_survey(spark, tables_dir))


def survey_forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.forecast_revisions(survey.monthly_mean(_current_survey(spark, tables_dir)))


def survey_latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.latest_forecasts(_current_survey(spark, tables_dir))


def survey_horizon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which horizons have both inflation and policy-rate forecasts, per survey and month."""
    return survey.horizon_coverage(_current_survey(spark, tables_dir))


def survey_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey.quality_report(Tables(spark, tables_dir).survey_forecasts)


# ---------------------------------------------------------------- series


def _current_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.current_points(t.series_points, t.series_catalog)


def load_series_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate series vintages: write the current values and the quarantined points."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "load_series_points")
    write_new_table(series.quarantined_points(t.series_points, t.series_catalog), f"{out}/quarantine")
    current = series.current_points(t.series_points, t.series_catalog)
    return write_new_table(current, f"{out}/current").select(*series.CURRENT_COLUMNS)


def hp_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hp_trend(_current_series(spark, tables_dir))


def hamilton_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hamilton(_current_series(spark, tables_dir))


def ols_lag_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.ols_lag_fit(_current_series(spark, tables_dir), t.series_catalog)


def gdp_gap_hp(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.gdp_gap_hp(_current_series(spark, tables_dir), t.series_catalog)


def gdp_gap_hamilton(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.gdp_gap_hamilton(_current_series(spark, tables_dir), t.series_catalog)


def series_lag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.lag_matrix(_current_series(spark, tables_dir))


def series_quasi_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.quasi_differences(_current_series(spark, tables_dir))


def series_demean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.demeaned(_current_series(spark, tables_dir))


def series_quarterly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.monthly_to_quarterly(_current_series(spark, tables_dir))


def macro_series_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP, consumption, production and unemployment of every economy, side by side by quarter."""
    t = Tables(spark, tables_dir)
    return series.aligned_series(t.series_points, t.series_catalog)


def series_missing_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.missing_quarters(_current_series(spark, tables_dir))


def series_vintage_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.vintage_revisions(t.series_points, t.series_catalog)


def gdp_real_time_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.real_time_gdp_gap(t.series_points, t.series_catalog)


def gdp_gap_hp_vintage_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HP output gap of every GDP vintage at every quarter, beside its final value."""
    t = Tables(spark, tables_dir)
    return series.gdp_gap_by_vintage(t.series_points, t.series_catalog)


def hamilton_gdp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.hamilton_forecast(_current_series(spark, tables_dir), t.series_catalog)


# ---------------------------------------------------------------- bonds


def load_bond_quotes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the quote text: write the typed table and the quarantined raw rows."""
    raw = Tables(spark, tables_dir).bond_quotes
    out = out_dir or new_run_folder(spark, "load_bond_quotes")
    write_new_table(bonds.quarantined_quotes(raw), f"{out}/quarantine")
    return write_new_table(bonds.typed_quotes(raw), f"{out}/current").select(
        "bond_type", "issuer", "maturity_date", "base_date", *bonds.NUMBER_COLUMNS)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.typed_quotes(Tables(spark, tables_dir).bond_quotes)


def bond_quarterly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.quarterly_mean(_quotes(spark, tables_dir))


def bond_yield_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.proxy_yields(Tables(spark, tables_dir).bond_quotes)


def _rate_4y(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.at_horizon(expected_real_rate(spark, tables_dir), 4)


def bond_mean_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.mean_spread(_rate_4y(spark, tables_dir), bond_quarterly_mean(spark, tables_dir))


def term_premium_all_maturities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.premium_adjusted(_rate_4y(spark, tables_dir), bond_quarterly_mean(spark, tables_dir))


def breakeven_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.breakeven(_quotes(spark, tables_dir))


def forward_real_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-based neutral rate: the five-year real rate expected five years ahead."""
    return bonds.forward_real_rate(_quotes(spark, tables_dir))


def bond_quotes_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.quality_report(Tables(spark, tables_dir).bond_quotes)


def bond_daily_hp_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.daily_hp_trend(_quotes(spark, tables_dir))


def bond_yield_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.yield_quantiles(_quotes(spark, tables_dir))


# ---------------------------------------------------------------- gaps


def _official(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.official_gaps(Tables(spark, tables_dir).gap_sheet_cells)


def load_official_gap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract official gaps: write the gap table and the per-workbook unparsable counts."""
    cells = Tables(spark, tables_dir).gap_sheet_cells
    out = out_dir or new_run_folder(spark, "load_official_gap")
    write_new_table(gaps.unparsable_rows(cells), f"{out}/unparsable")
    return write_new_table(gaps.official_gaps(cells), f"{out}/current").select(
        "economy", "report", "date_quarter", "gap", "cells")


def official_gap_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.latest_official_gap(_official(spark, tables_dir))


def gap_revision_by_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.revisions_by_report(_official(spark, tables_dir))


def _gap_table(official: DataFrame, points: DataFrame, catalog: DataFrame) -> DataFrame:
    current = series.current_points(points, catalog)
    return gaps.output_gaps(official, series.gdp_codes(catalog), series.gdp_gap_hp(current, catalog),
                            series.gdp_gap_hamilton(current, catalog))


def output_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _gap_table(gaps.official_gaps(t.gap_sheet_cells), t.series_points, t.series_catalog)


def gap_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.agreement(output_gaps(spark, tables_dir))


def gap_persistence_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.persistence_fit(output_gaps(spark, tables_dir))


# ---------------------------------------------------------------- neutral rate


def rate_gap_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.rate_gap_panel(expected_real_rate(spark, tables_dir), output_gaps(spark, tables_dir))


def neutral_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.survey_proxies(expected_real_rate(spark, tables_dir))


def neutral_high_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.high_frequency(rate_gap_panel(spark, tables_dir))


def neutral_low_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.low_frequency(rate_gap_panel(spark, tables_dir))


def neutral_term_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.term_premium(expected_real_rate(spark, tables_dir),
                                bond_yield_quarterly(spark, tables_dir))


def neutral_long_bond(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bonds.long_bond_trend(bond_yield_quarterly(spark, tables_dir))


def policy_stance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-year expected real policy rate against the survey neutral-rate proxies."""
    raw = Tables(spark, tables_dir).survey_forecasts
    return neutral.policy_stance(survey.real_rate_term_structure(raw),
                                 neutral.survey_proxies(survey.expected_real_rate(raw)))


def gap_implied_rate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.rate_grid(rate_gap_panel(spark, tables_dir))


def neutral_estimates(spark: SparkSession, survey_rows: DataFrame, points: DataFrame,
                      catalog: DataFrame, cells: DataFrame, quotes: DataFrame) -> DataFrame:
    """All five neutral-rate estimates from the raw inputs, as one long table.

    The expected real rates, the output-gap table and the bond yields feed
    several estimates; each is materialised once with ``checkpoint`` (in the
    session's shared folder), so every branch reads it instead of recomputing
    it, and a lost executor does not send the job back to the raw scans.
    """
    expected = survey.expected_real_rate(survey_rows)
    gap_table = _gap_table(gaps.official_gaps(cells), points, catalog)
    yields = bonds.proxy_yields(quotes)
    with shuffles_sized_for(spark, max(survey_rows.count(), points.count(), quotes.count())):
        return _estimates(spark, expected, gap_table, yields)


def _estimates(spark: SparkSession, expected: DataFrame, gap_table: DataFrame, yields: DataFrame) -> DataFrame:
    shared_folder(spark)  # sets a local session's checkpoint folder; fails on a cluster without one
    expected, gap_table, yields = expected.checkpoint(), gap_table.checkpoint(), yields.checkpoint()
    panel = neutral.rate_gap_panel(expected, gap_table)
    return neutral.report(
        neutral.survey_proxies(expected),
        neutral.high_frequency(panel),
        neutral.low_frequency(panel),
        neutral.term_premium(expected, yields),
        bonds.long_bond_trend(yields),
    )


def neutral_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five neutral-rate estimates computed from the tables in ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return neutral_estimates(spark, t.survey_forecasts, t.series_points, t.series_catalog,
                             t.gap_sheet_cells, t.bond_quotes)


def neutral_rate_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute all five estimates and publish them as one table partitioned by result."""
    out = out_dir or new_run_folder(spark, "neutral_rate_report")
    return write_new_table(neutral_results(spark, tables_dir), out, ["result"])


REFRESHED = "run string, economy string, seen_until bigint"


def refresh_neutral_table(spark: SparkSession, tables_dir: str, root: str,
                          survey_rows: DataFrame | None = None) -> DataFrame:
    """Publish the neutral-rate table, or refresh only the economies with new survey rows.

    Two tables lie under ``root``: ``results``, by run, and ``refreshed``, which
    lists the economies that each finished run worked out and the newest
    ``ingested_at`` it saw. An economy's current rows are those of the last run
    that lists it. A later run recomputes the economies with survey rows after
    that time, from inputs restricted to them (every estimate is computed
    within one economy); as estimates use the full sample, their rows may
    change in every quarter. The list is written last, in one file: a run that
    was stopped before has no effect, and the next one does its work.
    ``survey_rows`` replaces the survey table when given.
    """
    t = Tables(spark, tables_dir)
    raw = survey_rows if survey_rows is not None else t.survey_forecasts
    # An empty write makes the folder, so that a new table reads as empty.
    spark.createDataFrame([], REFRESHED).write.mode("append").parquet(f"{root}/refreshed")
    refreshed = spark.read.schema(REFRESHED).parquet(f"{root}/refreshed")
    mark = refreshed.agg(F.max("seen_until")).first()[0]
    newest = raw.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    catalog, points, cells, quotes = (t.series_catalog, t.series_points, t.gap_sheet_cells,
                                      t.bond_quotes)
    changed = None
    if mark is not None:
        changed = raw.where(F.unix_micros("ingested_at") > F.lit(mark)).select("economy").distinct()
        only = changed.select(F.col("economy").alias("_e"))

        def restrict(df: DataFrame, col: str = "economy") -> DataFrame:
            return df.join(only, df[col] == only["_e"], "left_semi")

        raw, catalog, cells, quotes = (restrict(raw), restrict(catalog), restrict(cells),
                                       restrict(quotes, "issuer"))
        points = points.join(catalog.select("code"), "code", "left_semi")
    if changed is None or not changed.isEmpty():
        results = neutral_estimates(spark, raw, points, catalog, cells, quotes)
        run = write_run(results.select(*neutral.REPORT_COLUMNS), f"{root}/results")
        if changed is None:
            changed = spark.read.parquet(f"{root}/results/run={run}").select("economy").distinct()
        (changed.select(F.lit(run).alias("run"), "economy",
                        F.lit(newest).cast("bigint").alias("seen_until"))
         .coalesce(1).write.mode("append").parquet(f"{root}/refreshed"))
    last = (spark.read.schema(REFRESHED).parquet(f"{root}/refreshed")
            .groupBy("economy").agg(F.max("run").alias("run")))
    return (spark.read.parquet(f"{root}/results").join(last, ["economy", "run"], "left_semi")
            .select(*neutral.REPORT_COLUMNS))


def neutral_rate_vintages(spark: SparkSession, tables_dir: str,
                          known_before: Sequence[dt.date] = vintages.QUARTER_STARTS) -> DataFrame:
    """All five estimates as they would have been published at past quarter starts.

    Each date sees only survey rows ingested, series points published and
    bonds quoted before it; every trend, regression and premium is fitted
    anew. All dates are worked out in one plan.
    """
    t = Tables(spark, tables_dir)
    results = _estimates(
        spark,
        survey.expected_real_rate(vintages.known_forecasts(t.survey_forecasts, known_before)),
        _gap_table(vintages.official_gaps_at_every(gaps.official_gaps(t.gap_sheet_cells), known_before),
                   vintages.known_points(t.series_points, t.series_catalog, known_before),
                   vintages.catalog_at_every(t.series_catalog, known_before)),
        vintages.known_yields(bonds.proxy_yields(t.bond_quotes), known_before))
    return vintages.by_vintage(results, known_before)


def neutral_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.changes(neutral_results(spark, tables_dir))


def neutral_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.estimate_range(neutral_results(spark, tables_dir))


def neutral_rate_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neutral.latest_estimates(neutral_results(spark, tables_dir))


def neutral_rate_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return neutral.region_summary(survey.expected_real_rate(t.survey_forecasts), t.economies)


def neutral_rate_band_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, mean and highest neutral-rate estimate per region and quarter."""
    return neutral.band_by_region(neutral_results(spark, tables_dir),
                                  Tables(spark, tables_dir).economies)


def orphan_economy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return neutral.orphan_codes(t.economies, {
        "survey_forecasts.economy": t.survey_forecasts.select("economy"),
        "series_catalog.economy": t.series_catalog.select("economy"),
        "bond_quotes.issuer": t.bond_quotes.select("issuer"),
        "gap_sheet_cells.economy": t.gap_sheet_cells.select("economy"),
    })


def real_rate_curve_hp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HP trend of each survey's real rate per horizon and calculation window."""
    curve = real_rate_term_structure(spark, tables_dir)
    return hp_filter(curve, ["survey_id", "economy", "calc_base", "horizon"], "date_quarter",
                     ["real_rate"], trend_names=["trend"])
