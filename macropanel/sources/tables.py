"""Declared schemas of the raw input tables and a reader that applies them.

Every input is read with its declared schema, never inferred, so a type change
in the files fails at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ECONOMIES = T.StructType([
    T.StructField("economy", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("currency", T.StringType()),
])

SURVEY_FORECASTS = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("economy", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("indicator_detail", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("target_year", T.StringType()),
    T.StructField("calc_base", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("std_dev", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("respondents", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("economy", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("unit", T.StringType()),
])

SERIES_POINTS = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("ref_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

# The treasury file is text: every cell is read as a string and parsed later.
BOND_QUOTES = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("bond_type", "issuer", "maturity_date", "base_date", "buy_rate",
                 "sell_rate", "buy_price", "sell_price", "base_price")
])

GAP_SHEET_CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("economy", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cell_a", T.StringType()),
    T.StructField("cell_b", T.StringType()),
    T.StructField("cell_c", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "economies": ECONOMIES,
    "survey_forecasts": SURVEY_FORECASTS,
    "series_catalog": SERIES_CATALOG,
    "series_points": SERIES_POINTS,
    "bond_quotes": BOND_QUOTES,
    "gap_sheet_cells": GAP_SHEET_CELLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
