"""Physical plans: pushdown, no single-partition stages, Python only where it is needed."""

import inspect

import pytest

from data_folder import tables
from macropanel import jobs

PYTHON_NODES = ("FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython", "BatchEvalPython")
# Jobs whose plans contain a grouped map (HP filter) or the vectorised regression solve.
USES_PYTHON = {
    "hp_trend", "hamilton_trend", "ols_lag_fit", "gdp_gap_hp", "gdp_gap_hamilton",
    "gdp_gap_hp_vintage_panel", "hamilton_gdp_forecast", "bond_daily_hp_trend", "output_gaps",
    "gap_agreement", "gap_persistence_fit", "rate_gap_panel", "neutral_survey",
    "neutral_high_frequency", "neutral_low_frequency", "neutral_long_bond",
    "gap_implied_rate_grid", "neutral_rate_changes", "neutral_rate_range", "neutral_rate_latest",
    "real_rate_curve_hp", "policy_stance",
    "neutral_rate_band_by_region", "neutral_results",
}
WRITERS = {"load_survey_forecasts", "load_series_points", "load_bond_quotes", "load_official_gap",
           "neutral_rate_report"}


def plain_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "tables_dir"] \
                and not name.startswith("_") and name not in WRITERS:
            yield name, fn


def plan_text(df):
    """The formatted physical plan, as ``DataFrame.explain('formatted')`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name, fn", list(plain_jobs()))
def test_plan_shape(spark, name, fn):
    plan = plan_text(fn(spark, tables("sf0.001")))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in USES_PYTHON), name


def test_survey_filters_reach_the_scan(spark):
    plan = plan_text(jobs.expected_real_rate(spark, tables("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(indicator, [CPI,Policy rate])" in p and "EqualTo(calc_base,0)" in p
               for p in pushed)


def test_bond_type_filter_reaches_the_scan(spark):
    plan = plan_text(jobs.bond_yield_quarterly(spark, tables("sf0.001")))
    assert "EqualTo(bond_type,Inflation-Linked Semiannual)" in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_text(jobs.series_quarterly_mean(spark, tables("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<code:bigint,economy:string,frequency:string>" in schemas
    assert "ReadSchema: struct<code:bigint,ref_date:date,value:double,published_at:timestamp>" in schemas
