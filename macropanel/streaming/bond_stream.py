"""Quarterly bond yields kept current while quote files arrive.

Identical rows may arrive again in later files: streaming deduplication keeps
the rows already seen in its state, so a copy counts once whenever it comes.
Quote days may arrive late and still count, since no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import to_quarter
from macropanel.plans.bonds import RAW_COLUMNS, parse_text, with_valid_dates
from macropanel.sources.tables import BOND_QUOTES


def read_quotes(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(BOND_QUOTES)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def quarterly_mean_updates(quotes_text: DataFrame) -> DataFrame:
    """Stream of updated quarterly means per issuer, bond type, maturity year and quarter."""
    quotes = with_valid_dates(parse_text(quotes_text.select(*RAW_COLUMNS).dropDuplicates()))
    return (
        quotes.groupBy("issuer", "bond_type", F.year("maturity_date").alias("maturity_year"),
                       to_quarter("base_date").alias("date_quarter"))
        .agg(F.avg("buy_rate").alias("buy_rate_mean"), F.avg("sell_rate").alias("sell_rate_mean"),
             F.count(F.lit(1)).alias("quotes"))
    )
