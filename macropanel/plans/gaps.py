"""Official output gaps from exported workbook rows, and comparisons with estimated gaps.

Each economy publishes a workbook per quarterly report. In the gap sheet rows
1-8 are notes, row 9 the header and data follows from row 10; blank rows,
'n.a.' values and footer lines give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions import decimal_number, quarter_cell
from macropanel.operators.panel import to_long

GAP_SHEET = "Chart 2.2.4"
FIRST_DATA_ROW = 10
# The report whose official gap fixes the quarters of the neutral-rate panel.
PANEL_REPORT = "202306"


def gap_cells(cells: DataFrame) -> DataFrame:
    """Data rows of the gap sheet with the parsed quarter and gap (NULL when unparsable)."""
    return (
        cells.where((F.col("sheet") == GAP_SHEET) & (F.col("row_number") >= FIRST_DATA_ROW))
        .withColumn("date_quarter", quarter_cell("cell_a"))
        .withColumn("gap", decimal_number("cell_b"))
    )


def official_gaps(cells: DataFrame) -> DataFrame:
    """Mean parsed gap per economy, report and quarter, with the number of cells."""
    return (
        gap_cells(cells)
        .where(F.col("date_quarter").isNotNull() & F.col("gap").isNotNull())
        .groupBy("economy", "report", "date_quarter")
        .agg(F.avg("gap").alias("gap"), F.count(F.lit(1)).alias("cells"))
    )


def unparsable_rows(cells: DataFrame) -> DataFrame:
    """Per workbook, the data rows with some text that still give no gap."""
    def filled(c: str):
        return F.coalesce(F.trim(F.col(c)) != "", F.lit(False))

    parsed = gap_cells(cells)
    non_blank = filled("cell_a") | filled("cell_b") | filled("cell_c")
    failed = F.col("date_quarter").isNull() | F.col("gap").isNull()
    return (
        parsed.where(non_blank & failed)
        .groupBy("workbook", "economy", "report")
        .agg(F.count(F.lit(1)).alias("unparsable_rows"))
    )


def latest_official_gap(official: DataFrame) -> DataFrame:
    """Per economy and quarter, the gap of the latest report that has the quarter."""
    return official.groupBy("economy", "date_quarter").agg(
        F.max("report").alias("report"), F.max_by("gap", "report").alias("gap"))


def revisions_by_report(official: DataFrame) -> DataFrame:
    """Each published gap against the previous report's gap for the same quarter."""
    w = Window.partitionBy("economy", "date_quarter").orderBy("report")
    return official.select(
        "economy", "report", "date_quarter", "gap",
        F.lag("report").over(w).alias("prev_report"),
        F.lag("gap").over(w).alias("prev_gap"),
        (F.col("gap") - F.lag("gap").over(w)).alias("revision"))


def output_gaps(official: DataFrame, gdp_codes: DataFrame, hp_gaps: DataFrame,
                hamilton_gaps: DataFrame, report: str = PANEL_REPORT) -> DataFrame:
    """Official, HP and Hamilton gaps on the official quarters of one report.

    One row per official (economy, quarter) and GDP code of the economy (code
    NULL when there is none); estimated gaps are NULL where the code has none.
    """
    base = official.where(F.col("report") == report).select(
        "economy", "date_quarter", F.col("gap").alias("gap_official"))
    codes = gdp_codes.select("economy", F.col("code").alias("gdp_code"))
    hp = hp_gaps.select(F.col("code").alias("gdp_code"), "date_quarter", "gap_hp")
    ham = hamilton_gaps.select(F.col("code").alias("gdp_code"), "date_quarter", "gap_hamilton")
    return (
        base.join(codes, "economy", "left")
        .join(hp, ["gdp_code", "date_quarter"], "left")
        .join(ham, ["gdp_code", "date_quarter"], "left")
        .select("economy", "gdp_code", "date_quarter", "gap_official", "gap_hp", "gap_hamilton")
    )


def agreement(gaps: DataFrame) -> DataFrame:
    """Mean absolute difference and correlation of estimated and official gaps."""
    complete = gaps.where(F.col("gap_official").isNotNull() & F.col("gap_hp").isNotNull()
                          & F.col("gap_hamilton").isNotNull())

    def corr(other: str):
        ok = ((F.count(F.lit(1)) >= 2) & (F.var_pop("gap_official") > 0)
              & (F.var_pop(other) > 0))
        return F.when(ok, F.corr("gap_official", other))

    return complete.groupBy("economy", "gdp_code").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.avg(F.abs(F.col("gap_official") - F.col("gap_hp"))).alias("mad_hp"),
        F.avg(F.abs(F.col("gap_official") - F.col("gap_hamilton"))).alias("mad_hamilton"),
        corr("gap_hp").alias("corr_hp"),
        corr("gap_hamilton").alias("corr_hamilton"),
    )


def persistence_fit(gaps: DataFrame) -> DataFrame:
    """First-order autoregression g = intercept + rho * previous g, per gap measure."""
    long = to_long(gaps, ["economy", "gdp_code", "date_quarter"],
                   {"official": "gap_official", "hp": "gap_hp", "hamilton": "gap_hamilton"},
                   "measure", "g").where(F.col("g").isNotNull())
    w = Window.partitionBy("economy", "gdp_code", "measure").orderBy("date_quarter")
    pairs = long.withColumn("g_prev", F.lag("g").over(w)).where(F.col("g_prev").isNotNull())
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("g_prev") > 0)
    rho = F.try_divide(F.covar_pop("g_prev", "g"), F.var_pop("g_prev"))
    return pairs.groupBy("economy", "gdp_code", "measure").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(ok, rho).alias("rho"),
        F.when(ok, F.avg("g") - rho * F.avg("g_prev")).alias("intercept"),
    )
