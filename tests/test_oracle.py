"""Each query against its expected-result SQL in DuckDB, on the given tables and the odd tables."""

import pytest

from data_folder import tables
from compare import assert_same_rows, duck_rows, duckdb_views, spark_rows
from macropanel import jobs
from macropanel.plans import bonds_sql, gaps_sql, neutral_sql, series_sql, survey_sql

CASES = {
    "load_survey_forecasts": (jobs.load_survey_forecasts, survey_sql.CURRENT_SURVEY_FORECASTS_SQL),
    "survey_horizon_filter": (jobs.survey_horizon_filter, survey_sql.SURVEY_HORIZON_ROWS_SQL),
    "survey_monthly_mean": (jobs.survey_monthly_mean, survey_sql.SURVEY_MONTHLY_MEAN_SQL),
    "survey_quarterly_mean": (jobs.survey_quarterly_mean, survey_sql.SURVEY_QUARTERLY_MEAN_SQL),
    "survey_monthly_real_rate": (jobs.survey_monthly_real_rate,
                                 survey_sql.SURVEY_MONTHLY_REAL_RATE_SQL),
    "expected_real_rate": (jobs.expected_real_rate, survey_sql.EXPECTED_REAL_RATE_SQL),
    "real_rate_term_structure": (jobs.real_rate_term_structure,
                                 survey_sql.REAL_RATE_TERM_STRUCTURE_SQL),
    "expected_real_rate_economy": (jobs.expected_real_rate_economy,
                                   survey_sql.EXPECTED_REAL_RATE_ECONOMY_SQL),
    "survey_consensus_economy": (jobs.survey_consensus_economy, survey_sql.SURVEY_CONSENSUS_SQL),
    "survey_dispersion_quarterly": (jobs.survey_dispersion_quarterly,
                                    survey_sql.SURVEY_DISPERSION_SQL),
    "survey_forecast_revisions": (jobs.survey_forecast_revisions, survey_sql.SURVEY_REVISIONS_SQL),
    "survey_latest_forecasts": (jobs.survey_latest_forecasts, survey_sql.SURVEY_LATEST_SQL),
    "survey_quality_report": (jobs.survey_quality_report, survey_sql.SURVEY_QUALITY_SQL),
    "load_series_points": (jobs.load_series_points, series_sql.CURRENT_SERIES_POINTS_SQL),
    "series_vintage_revisions": (jobs.series_vintage_revisions,
                                 series_sql.SERIES_VINTAGE_REVISIONS_SQL),
    "series_quarterly_mean": (jobs.series_quarterly_mean, series_sql.SERIES_QUARTERLY_MEAN_SQL),
    "series_missing_quarters": (jobs.series_missing_quarters,
                                series_sql.SERIES_MISSING_QUARTERS_SQL),
    "series_lag_matrix": (jobs.series_lag_matrix, series_sql.SERIES_LAG_MATRIX_SQL),
    "series_quasi_difference": (jobs.series_quasi_difference,
                                series_sql.SERIES_QUASI_DIFFERENCE_SQL),
    "series_demean": (jobs.series_demean, series_sql.SERIES_DEMEAN_SQL),
    "macro_series_panel": (jobs.macro_series_panel, series_sql.MACRO_SERIES_PANEL_SQL),
    "survey_horizon_coverage": (jobs.survey_horizon_coverage,
                                survey_sql.SURVEY_HORIZON_COVERAGE_SQL),
    "forward_real_rate": (jobs.forward_real_rate, bonds_sql.FORWARD_REAL_RATE_SQL),
    "load_bond_quotes": (jobs.load_bond_quotes, bonds_sql.TYPED_BOND_QUOTES_SQL),
    "bond_quarterly_mean": (jobs.bond_quarterly_mean, bonds_sql.BOND_QUARTERLY_MEAN_SQL),
    "bond_yield_quarterly": (jobs.bond_yield_quarterly, bonds_sql.BOND_PROXY_YIELDS_SQL),
    "bond_mean_spread": (jobs.bond_mean_spread, bonds_sql.BOND_MEAN_SPREAD_SQL),
    "term_premium_all_maturities": (jobs.term_premium_all_maturities,
                                    bonds_sql.TERM_PREMIUM_ALL_MATURITIES_SQL),
    "breakeven_inflation": (jobs.breakeven_inflation, bonds_sql.BREAKEVEN_INFLATION_SQL),
    "bond_quotes_quality_report": (jobs.bond_quotes_quality_report,
                                   bonds_sql.BOND_QUOTES_QUALITY_SQL),
    "neutral_term_premium": (jobs.neutral_term_premium, bonds_sql.NEUTRAL_TERM_PREMIUM_SQL),
    "load_official_gap": (jobs.load_official_gap, gaps_sql.OFFICIAL_GAPS_SQL),
    "official_gap_latest": (jobs.official_gap_latest, gaps_sql.OFFICIAL_GAP_LATEST_SQL),
    "gap_revision_by_report": (jobs.gap_revision_by_report, gaps_sql.GAP_REVISION_BY_REPORT_SQL),
    "neutral_rate_region_summary": (jobs.neutral_rate_region_summary,
                                    neutral_sql.NEUTRAL_RATE_REGION_SUMMARY_SQL),
    "orphan_economy_codes": (jobs.orphan_economy_codes, neutral_sql.ORPHAN_ECONOMY_CODES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_result_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = tables(dataset)
    columns, got = spark_rows(job(spark, folder))
    want = duck_rows(duckdb_views(folder), sql, columns)
    assert_same_rows(got, want, columns)
