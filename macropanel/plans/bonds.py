"""Treasury quotes: parsing the text file, quarterly yields, premiums, breakevens.

The quote file holds text cells: day-first dates and numbers with a decimal
comma. Identical repeated rows count once. Rows whose dates do not parse are
quarantined; an unparsable number becomes NULL and the row stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions import day_first_date, decimal_comma_number, fisher_real_rate, to_quarter
from macropanel.operators.hp import DEFAULT_LAMBDA, hp_filter, hp_filter_long

RAW_COLUMNS = ["bond_type", "issuer", "maturity_date", "base_date", "buy_rate", "sell_rate",
               "buy_price", "sell_price", "base_price"]
NUMBER_COLUMNS = ["buy_rate", "sell_rate", "buy_price", "sell_price", "base_price"]

# Bond type labels, exactly as the quote file writes them.
LINKER_SEMIANNUAL = "Inflation-Linked Semiannual"
LINKER_TYPES = ["Inflation-Linked Zero", "Inflation-Linked Semiannual"]
NOMINAL_TYPES = ["Fixed-Rate Zero", "Fixed-Rate Semiannual"]
# Maturity years of the linkers used as market proxies of the neutral rate.
PROXY_MATURITIES = (2035, 2045)
LONG_BOND_MATURITY = 2045
# Terms, in days, of the two curve points that give the five-year rate five years ahead.
FIVE_YEARS, TEN_YEARS = 1826.25, 3652.5


def parse_text(rows: DataFrame) -> DataFrame:
    """Typed columns of raw quote rows, NULL where a cell fails to parse."""
    return rows.select(
        "bond_type", "issuer",
        day_first_date("maturity_date").alias("maturity_date"),
        day_first_date("base_date").alias("base_date"),
        *[decimal_comma_number(c).alias(c) for c in NUMBER_COLUMNS],
    )


def parse_quotes(raw: DataFrame) -> DataFrame:
    """Typed quotes of the distinct raw rows, dates NULL where they fail to parse."""
    return parse_text(raw.select(*RAW_COLUMNS).distinct())


def with_valid_dates(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("maturity_date").isNotNull() & F.col("base_date").isNotNull())


def typed_quotes(raw: DataFrame) -> DataFrame:
    """The curated quote table: distinct rows with both dates valid."""
    return with_valid_dates(parse_quotes(raw))


def quarantined_quotes(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (text kept) whose maturity or base date is unusable."""
    distinct = raw.select(*RAW_COLUMNS).distinct()
    reason = (
        F.when(day_first_date("maturity_date").isNull(), F.lit("bad maturity_date"))
        .when(day_first_date("base_date").isNull(), F.lit("bad base_date"))
    )
    return distinct.withColumn("reason", reason).where(F.col("reason").isNotNull())


def quarterly_mean(quotes: DataFrame) -> DataFrame:
    """Mean buy and sell yields per issuer, bond type, maturity year and quarter."""
    return (
        quotes.groupBy("issuer", "bond_type", F.year("maturity_date").alias("maturity_year"),
                       to_quarter("base_date").alias("date_quarter"))
        .agg(F.avg("buy_rate").alias("buy_rate_mean"), F.avg("sell_rate").alias("sell_rate_mean"),
             F.count(F.lit(1)).alias("quotes"))
    )


def proxy_yields(raw: DataFrame, maturities: Sequence[int] = PROXY_MATURITIES) -> DataFrame:
    """Quarterly mean buy yield of semiannual linkers maturing in the given years.

    Daily quotes go straight to quarters; bonds maturing in one year are pooled.
    """
    linkers = raw.where(F.col("bond_type") == LINKER_SEMIANNUAL)
    return (
        typed_quotes(linkers)
        .where(F.col("buy_rate").isNotNull())
        .withColumn("maturity_year", F.year("maturity_date"))
        .where(F.col("maturity_year").isin(*maturities))
        .groupBy("issuer", "maturity_year", to_quarter("base_date").alias("date_quarter"))
        .agg(F.avg("buy_rate").alias("bid_yield"), F.count(F.lit(1)).alias("quotes"))
    )


def linker_yields(quarterly: DataFrame) -> DataFrame:
    """Quarterly semiannual-linker yields per issuer and maturity year."""
    return quarterly.where((F.col("bond_type") == LINKER_SEMIANNUAL)
                           & F.col("buy_rate_mean").isNotNull()).select(
        "issuer", "maturity_year", "date_quarter", F.col("buy_rate_mean").alias("y"))


def spread_pairs(real_rate_4y: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Quarters where a survey's four-year real rate and a linker yield both exist."""
    r = real_rate_4y.select("survey_id", "economy", "date_quarter", F.col("real_rate").alias("r"))
    y = linker_yields(quarterly).withColumnRenamed("issuer", "economy")
    return r.join(y, ["economy", "date_quarter"]).where(F.col("r").isNotNull())


def mean_spread(real_rate_4y: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Term premium per survey and maturity year: mean of yield minus real rate."""
    return (
        spread_pairs(real_rate_4y, quarterly)
        .groupBy("survey_id", "economy", "maturity_year")
        .agg(F.avg(F.col("y") - F.col("r")).alias("premium"), F.count(F.lit(1)).alias("quarters"))
    )


def premium_adjusted(real_rate_4y: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Linker yields net of their own maturity's premium over the survey rate."""
    w = Window.partitionBy("survey_id", "economy", "maturity_year")
    return spread_pairs(real_rate_4y, quarterly).select(
        "survey_id", "economy", "maturity_year", "date_quarter",
        (F.col("y") - F.avg(F.col("y") - F.col("r")).over(w)).alias("adjusted"))


def forward_real_rate(quotes: DataFrame) -> DataFrame:
    """Five-year real rate expected five years ahead, per issuer and quarter.

    Each semiannual linker's mean yield of the quarter is a point of the curve,
    its term counted from the quarter's first day. The yields at five and ten
    years lie on the straight line between the nearest points on either side;
    a quarter without points on both sides of both terms gives no row. Yields
    are used as quoted. ``forward_5y5y`` is NULL at a five-year yield of -100.
    """
    curve = (
        quotes.where((F.col("bond_type") == LINKER_SEMIANNUAL) & F.col("buy_rate").isNotNull())
        .groupBy("issuer", to_quarter("base_date").alias("date_quarter"), "maturity_date")
        .agg(F.avg("buy_rate").alias("y"))
        .withColumn("point", F.struct(F.datediff("maturity_date", "date_quarter").alias("term"), "y"))
    )
    term = F.col("point.term")
    nearest = curve.groupBy("issuer", "date_quarter").agg(*[
        pick(F.when(side, F.col("point"))).alias(f"{name}_{n}")
        for n, days in ((5, FIVE_YEARS), (10, TEN_YEARS))
        for name, pick, side in (("below", F.max, term <= days), ("above", F.min, term > days))])

    def yield_at(n: int, days: float) -> Column:
        low, high = F.col(f"below_{n}"), F.col(f"above_{n}")
        share = (F.lit(days) - low["term"]) / (high["term"] - low["term"])
        return low["y"] + (high["y"] - low["y"]) * share

    return (
        nearest.select("issuer", "date_quarter", yield_at(5, FIVE_YEARS).alias("real_5y"),
                       yield_at(10, TEN_YEARS).alias("real_10y"))
        .where(F.col("real_5y").isNotNull() & F.col("real_10y").isNotNull())
        .withColumn("forward_5y5y", (F.try_divide(F.pow(1 + F.col("real_10y") / 100, F.lit(2)),
                                                  1 + F.col("real_5y") / 100) - 1) * 100)
    )


def breakeven(quotes: DataFrame) -> DataFrame:
    """Market-implied inflation from nominal and linker yields of one maturity year."""
    nominal = F.col("bond_type").isin(*NOMINAL_TYPES)
    linked = F.col("bond_type").isin(*LINKER_TYPES)
    return (
        quotes.where(F.col("buy_rate").isNotNull())
        .groupBy("issuer", F.year("maturity_date").alias("maturity_year"),
                 to_quarter("base_date").alias("date_quarter"))
        .agg(F.avg(F.when(nominal, F.col("buy_rate"))).alias("nominal"),
             F.avg(F.when(linked, F.col("buy_rate"))).alias("real"))
        .where(F.col("nominal").isNotNull() & F.col("real").isNotNull())
        .withColumn("breakeven", fisher_real_rate("nominal", "real"))
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Data-quality counts of the raw quote file per issuer and bond type.

    One scan: distinct rows with their number of copies first, then all counts.
    """
    keys = ["issuer", "bond_type"]
    counted = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    base = day_first_date("base_date")

    def copies(cond) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("long")

    return counted.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        copies(base.isNull()).alias("bad_base_date"),
        copies(day_first_date("maturity_date").isNull()).alias("bad_maturity"),
        copies(decimal_comma_number("buy_rate").isNull()).alias("missing_buy_rate"),
        copies(decimal_comma_number("sell_rate").isNull()).alias("missing_sell_rate"),
        F.min(base).alias("first_quote"),
        F.max(base).alias("last_quote"),
    )


def daily_yields(quotes: DataFrame) -> DataFrame:
    """Each bond's daily series: mean non-null buy rate per quote day."""
    return (
        quotes.where(F.col("buy_rate").isNotNull())
        .groupBy("issuer", "bond_type", "maturity_date", "base_date")
        .agg(F.avg("buy_rate").alias("buy_rate"))
    )


def daily_hp_trend(quotes: DataFrame, lam: float = DEFAULT_LAMBDA, chunk_rows: int = 2048,
                   margin_rows: int | None = None) -> DataFrame:
    """HP trend of each bond's daily buy yield over its life, in bounded chunks."""
    return hp_filter_long(daily_yields(quotes), ["issuer", "bond_type", "maturity_date"],
                          "base_date", "buy_rate", lam, "trend", chunk_rows, margin_rows)


def yield_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily linker yields.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds memory whatever the group size; a rank error of
    1/accuracy of the group size.
    """
    q = F.percentile_approx("buy_rate", [0.1, 0.5, 0.9], accuracy)
    return (
        quotes.where((F.col("bond_type") == LINKER_SEMIANNUAL) & F.col("buy_rate").isNotNull())
        .groupBy("issuer", F.year("maturity_date").alias("maturity_year"),
                 F.year("base_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
        .select("issuer", "maturity_year", "year", "quotes",
                F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def long_bond_trend(proxy: DataFrame, maturity: int = LONG_BOND_MATURITY,
                    lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """HP trend of each issuer's quarterly yield of the given maturity year."""
    series = proxy.where(F.col("maturity_year") == maturity).select(
        "issuer", "date_quarter", "bid_yield")
    return hp_filter(series, ["issuer"], "date_quarter", ["bid_yield"], lam,
                     ["bond_2045_hp"]).select("issuer", "date_quarter", "bond_2045_hp")
