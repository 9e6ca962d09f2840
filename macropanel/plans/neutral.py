"""Neutral real interest rate proxies and the published result table.

Five estimates, each per survey series (or per bond issuer):

* survey: the four-year expected real rate, and the HP trend of the one-year
  expected real rate, fitted over the whole one-year history before joining;
* high frequency: rate + (gap - 0.84 * previous gap) / 0.75 for each of the
  official, HP and Hamilton output gaps, with both constants fixed;
* low frequency: HP trends of those rates and of the four-year rate;
* term premium: 2035 and 2045 linker yields minus their mean spread over the
  four-year rate, measured on the quarters where all three exist;
* long bond: HP trend of the quarterly 2045 linker yield.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.hp import DEFAULT_LAMBDA, hp_filter
from macropanel.operators.panel import join_many, to_long

# Persistence of the output gap and sensitivity of the gap to the real-rate
# gap, both fixed rather than estimated.
GAP_PERSISTENCE = 0.84
GAP_SENSITIVITY = 0.75
# Values tried around the fixed constants by the sensitivity grid.
GRID_PERSISTENCE = (0.70, 0.84, 0.90)
GRID_SENSITIVITY = (0.50, 0.75, 1.00)

GAPS = ("gap_official", "gap_hp", "gap_hamilton")
SURVEY_SERIES = ["survey_id", "economy"]
PANEL_SERIES = ["survey_id", "economy", "gdp_code"]
REPORT_COLUMNS = ["result", "survey_id", "economy", "gdp_code", "date_quarter", "proxy", "values"]
REPORT_SERIES = ["result", "survey_id", "economy", "gdp_code", "proxy"]


def at_horizon(expected: DataFrame, h: int) -> DataFrame:
    return expected.where(F.col("horizon") == h).select(
        "survey_id", "economy", "date_quarter", "real_rate")


def survey_proxies(expected: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Four-year real rate and HP trend of the one-year real rate, on shared quarters."""
    one_year = hp_filter(at_horizon(expected, 1), SURVEY_SERIES, "date_quarter", ["real_rate"],
                         lam, ["survey_1y_hp"])
    four_year = at_horizon(expected, 4).withColumnRenamed("real_rate", "survey_4y")
    both = four_year.join(one_year.drop("real_rate"), [*SURVEY_SERIES, "date_quarter"])
    return to_long(both, [*SURVEY_SERIES, "date_quarter"],
                   {"survey_4y": "survey_4y", "survey_1y_hp": "survey_1y_hp"})


def policy_stance(term_structure: DataFrame, survey: DataFrame) -> DataFrame:
    """Monetary policy stance: current-year expected real rate minus the neutral proxies.

    The current-year rate is the horizon-0, 30-day-window survey real rate;
    a positive stance means policy is expected to be tighter than neutral.
    """
    current = term_structure.where((F.col("calc_base") == 0) & (F.col("horizon") == 0)).select(
        *SURVEY_SERIES, "date_quarter", F.col("real_rate").alias("real_rate_0y"))
    neutral_wide = survey.groupBy(*SURVEY_SERIES, "date_quarter").agg(
        F.max(F.when(F.col("proxy") == "survey_4y", F.col("values"))).alias("neutral_4y"),
        F.max(F.when(F.col("proxy") == "survey_1y_hp", F.col("values"))).alias("neutral_1y_hp"))
    return current.join(neutral_wide, [*SURVEY_SERIES, "date_quarter"]).select(
        *SURVEY_SERIES, "date_quarter", "real_rate_0y", "neutral_4y", "neutral_1y_hp",
        (F.col("real_rate_0y") - F.col("neutral_4y")).alias("stance_4y"),
        (F.col("real_rate_0y") - F.col("neutral_1y_hp")).alias("stance_1y_hp"))


def rate_gap_panel(expected: DataFrame, gaps: DataFrame) -> DataFrame:
    """Quarters with the four-year real rate and all three gaps, per survey and GDP code."""
    rate = at_horizon(expected, 4).withColumnRenamed("real_rate", "survey_4y")
    return (
        rate.join(gaps, ["economy", "date_quarter"])
        .where(F.col("survey_4y").isNotNull() & F.col("gap_official").isNotNull()
               & F.col("gap_hp").isNotNull() & F.col("gap_hamilton").isNotNull())
        .select(*PANEL_SERIES, "date_quarter", "survey_4y", *GAPS)
    )


def _with_previous_gaps(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PANEL_SERIES).orderBy("date_quarter")
    return panel.withColumns({f"{g}_prev": F.lag(g).over(w) for g in GAPS})


def high_frequency_wide(panel: DataFrame, rho: float = GAP_PERSISTENCE,
                        sensitivity: float = GAP_SENSITIVITY) -> DataFrame:
    """Gap-implied rates per panel row; NULL on each series' first row."""
    lagged = _with_previous_gaps(panel)
    rates = {
        f"rate_{g}": F.col("survey_4y") + (F.col(g) - F.lit(rho) * F.col(f"{g}_prev")) / sensitivity
        for g in GAPS
    }
    return lagged.select(*PANEL_SERIES, "date_quarter", "survey_4y",
                         *[expr.alias(name) for name, expr in rates.items()])


def high_frequency(panel: DataFrame) -> DataFrame:
    wide = high_frequency_wide(panel)
    return to_long(wide, [*PANEL_SERIES, "date_quarter"],
                   {**{g: f"rate_{g}" for g in GAPS}, "survey_4y": "survey_4y"})


def low_frequency(panel: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """HP trends of the gap-implied rates and the four-year rate, complete rows only."""
    wide = high_frequency_wide(panel).dropna(
        subset=["survey_4y", *[f"rate_{g}" for g in GAPS]])
    measures = [*[f"rate_{g}" for g in GAPS], "survey_4y"]
    trends = hp_filter(wide, PANEL_SERIES, "date_quarter", measures, lam,
                       [f"{m}_hp" for m in measures])
    return to_long(trends, [*PANEL_SERIES, "date_quarter"],
                   {**{g: f"rate_{g}_hp" for g in GAPS}, "survey_4y": "survey_4y_hp"})


def term_premium(expected: DataFrame, proxy_yields: DataFrame,
                 maturities: Sequence[int] = (2035, 2045)) -> DataFrame:
    """Linker yields net of a constant premium over the four-year real rate.

    The premium of each maturity is the mean of yield minus rate over the
    quarters where the rate and every maturity's yield exist.
    """
    rate = at_horizon(expected, 4).where(F.col("real_rate").isNotNull())
    yields = [
        proxy_yields.where(F.col("maturity_year") == m).select(
            F.col("issuer").alias("economy"), "date_quarter", F.col("bid_yield").alias(f"y{m}"))
        for m in maturities
    ]
    joined = join_many([rate, *yields], ["economy", "date_quarter"])
    w = Window.partitionBy(*SURVEY_SERIES)
    adjusted = joined.select(
        *SURVEY_SERIES, "date_quarter",
        *[(F.col(f"y{m}") - F.avg(F.col(f"y{m}") - F.col("real_rate")).over(w)).alias(f"bond_{m}")
          for m in maturities])
    return to_long(adjusted, [*SURVEY_SERIES, "date_quarter"],
                   {f"bond_{m}": f"bond_{m}" for m in maturities})


def report(survey: DataFrame, high: DataFrame, low: DataFrame, premium: DataFrame,
           long_bond: DataFrame) -> DataFrame:
    """All five estimates in one long table with a ``result`` column."""
    null_long = F.lit(None).cast("bigint")
    parts = [
        survey.select(F.lit("survey").alias("result"), "survey_id", "economy",
                      null_long.alias("gdp_code"), "date_quarter", "proxy", "values"),
        high.select(F.lit("high_frequency").alias("result"), "survey_id", "economy", "gdp_code",
                    "date_quarter", "proxy", "values"),
        low.select(F.lit("low_frequency").alias("result"), "survey_id", "economy", "gdp_code",
                   "date_quarter", "proxy", "values"),
        premium.select(F.lit("term_premium").alias("result"), "survey_id", "economy",
                       null_long.alias("gdp_code"), "date_quarter", "proxy", "values"),
        long_bond.select(F.lit("long_bond").alias("result"), null_long.alias("survey_id"),
                         F.col("issuer").alias("economy"), null_long.alias("gdp_code"),
                         "date_quarter", F.lit("bond_2045_hp").alias("proxy"),
                         F.col("bond_2045_hp").alias("values")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def rate_grid(panel: DataFrame, rhos: Sequence[float] = GRID_PERSISTENCE,
              sensitivities: Sequence[float] = GRID_SENSITIVITY) -> DataFrame:
    """Gap-implied rates for every persistence, sensitivity and gap."""
    lagged = _with_previous_gaps(panel)
    combos = F.array(*[F.struct(F.lit(float(r)).alias("rho"), F.lit(float(s)).alias("sensitivity"))
                       for r in rhos for s in sensitivities])
    gaps = F.array(*[F.struct(F.lit(g).alias("proxy"), F.col(g).alias("g"),
                              F.col(f"{g}_prev").alias("g_prev")) for g in GAPS])
    grid = (
        lagged.select(*PANEL_SERIES, "date_quarter", "survey_4y", gaps.alias("_gaps"),
                      F.explode(combos).alias("_c"))
        .select("*", F.explode("_gaps").alias("_g"))
    )
    values = F.col("survey_4y") + (F.col("_g.g") - F.col("_c.rho") * F.col("_g.g_prev")) \
        / F.col("_c.sensitivity")
    return grid.select(*PANEL_SERIES, "date_quarter", F.col("_c.rho").alias("rho"),
                       F.col("_c.sensitivity").alias("sensitivity"),
                       F.col("_g.proxy").alias("proxy"), values.alias("values"))


def changes(published: DataFrame) -> DataFrame:
    """Quarter-on-quarter change of every estimate series."""
    w = Window.partitionBy(*REPORT_SERIES).orderBy("date_quarter")
    return published.select(
        *REPORT_SERIES, "date_quarter", "values",
        F.lag("date_quarter").over(w).alias("prev_quarter"),
        (F.col("values") - F.lag("values").over(w)).alias("change"))


def estimate_range(published: DataFrame) -> DataFrame:
    """Band of all non-null estimates per economy and quarter."""
    return (
        published.where(F.col("values").isNotNull())
        .groupBy("economy", "date_quarter")
        .agg(F.count(F.lit(1)).alias("estimates"), F.min("values").alias("low"),
             F.max("values").alias("high"), F.avg("values").alias("mid"))
    )


def latest_estimates(published: DataFrame) -> DataFrame:
    """Most recent non-null value of every estimate series."""
    return (
        published.where(F.col("values").isNotNull())
        .groupBy(*REPORT_SERIES)
        .agg(F.max("date_quarter").alias("date_quarter"),
             F.max_by("values", "date_quarter").alias("values"))
    )


def region_summary(expected: DataFrame, economies: DataFrame) -> DataFrame:
    """Mean four-year survey real rate per region and quarter, one vote per economy.

    Like the survey proxies, it counts a survey's quarters in which both the
    one-year and the four-year rate are there.
    """
    per_economy = (
        at_horizon(expected, 4).where(F.col("real_rate").isNotNull())
        .join(at_horizon(expected, 1).drop("real_rate"), [*SURVEY_SERIES, "date_quarter"], "left_semi")
        .groupBy("economy", "date_quarter").agg(F.avg("real_rate").alias("economy_rate"))
    )
    return (
        per_economy.join(economies.select("economy", "region"), "economy")
        .groupBy("region", "date_quarter")
        .agg(F.count(F.lit(1)).alias("economies"), F.avg("economy_rate").alias("mean_rate"))
    )


def band_by_region(published: DataFrame, economies: DataFrame) -> DataFrame:
    """Lowest, mean and highest estimate per region and quarter.

    The mean takes each economy's own mean once, so an economy with many
    surveys, GDP series or proxies weighs no more than another.
    """
    per_economy = (
        published.where(F.col("values").isNotNull())
        .groupBy("economy", "date_quarter")
        .agg(F.count(F.lit(1)).alias("n"), F.min("values").alias("low"),
             F.avg("values").alias("mean"), F.max("values").alias("high"))
    )
    return (
        per_economy.join(economies.select("economy", "region"), "economy")
        .groupBy("region", "date_quarter")
        .agg(F.count(F.lit(1)).alias("economies"), F.sum("n").alias("estimates"),
             F.min("low").alias("low"), F.avg("mean").alias("mean_rate"),
             F.max("high").alias("high"))
    )


def orphan_codes(economies: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Economy codes used by fact tables but missing from the economy list.

    ``sources`` maps a 'table.column' label to a one-column frame of codes.
    """
    known = economies.select("economy")
    parts = []
    for label, codes in sources.items():
        counted = codes.toDF("economy").groupBy("economy").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(known, "economy", "left_anti")
                     .select(F.lit(label).alias("source"), "economy", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
