"""Readers for the raw files the inputs are delivered in.

* Survey feed: JSON pages, each a document with its records in a list ``value``.
* Quote files: ``;``-separated text with a header line; cells may hold quoted
  separators, quotes and line breaks.
* Series: ``,``-separated value files in one folder per series code.

Every cell is read as text and typed afterwards, so one bad cell costs neither
its row nor its page, and what arrived stays readable in the quarantine
(column ``sent``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.functions import utc_timestamp
from macropanel.sources.tables import BOND_QUOTES, SERIES_POINTS, SURVEY_FORECASTS

Paths = str | Sequence[str]


def _as_text(schema: T.StructType, leave_out: Sequence[str] = ()) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema
                         if f.name not in leave_out])


def _typed(row: str, schema: T.StructType, text: Sequence[str]) -> list:
    """Columns of ``schema`` from the text fields of the struct ``row``; NULL where one does not parse."""
    def cell(f: T.StructField):
        c = F.col(f"{row}.{f.name}")
        if isinstance(f.dataType, T.TimestampType):
            return utc_timestamp(c)
        return c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)

    return [cell(f).alias(f.name) for f in schema if f.name in text]


def read_survey_pages(spark: SparkSession, paths: Paths, one_page_a_file: bool = False) -> DataFrame:
    """Records of the survey feed's JSON pages, as text, with the file they came in.

    A page is one line, or a whole file with ``one_page_a_file`` (for pages
    printed over several lines). Fields that the feed table lacks are ignored,
    missing fields are NULL. Columns: ``file``, ``unreadable``, ``sent`` (struct
    of the record's fields). A page that is no JSON document, or has no list
    ``value``, gives one row whose ``unreadable`` tells the page's text.
    """
    page = T.StructType([T.StructField("value", T.ArrayType(_as_text(SURVEY_FORECASTS))),
                         T.StructField("unreadable", T.StringType())])
    pages = (spark.read.schema(page).option("multiLine", str(one_page_a_file).lower())
             .option("columnNameOfCorruptRecord", "unreadable")
             .json([paths] if isinstance(paths, str) else list(paths)))
    no_list = F.col("value").isNull()
    return (
        pages.select(
            F.col("_metadata.file_path").alias("file"),
            F.when(no_list, F.coalesce("unreadable", F.lit("page without a list of records")))
            .alias("unreadable"),
            F.explode_outer("value").alias("sent"))
        .where(F.col("sent").isNotNull() | F.col("unreadable").isNotNull())
    )


def survey_records(pages: DataFrame) -> DataFrame:
    """Typed survey rows of :func:`read_survey_pages`, each with its text in ``sent``."""
    return pages.where(F.col("unreadable").isNull()).select(
        *_typed("sent", SURVEY_FORECASTS, SURVEY_FORECASTS.fieldNames()), "sent")


def read_quote_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Rows of the treasury quote files, all cells as text.

    Columns are taken by position, whatever the header line calls them. A cell
    in double quotes may hold separators, line breaks and doubled quotes. An
    empty bond type or issuer stays empty text; any other empty cell is NULL.
    A file is read by one task, since a line break may lie inside a cell.
    """
    rows = (spark.read.schema(BOND_QUOTES)
            .options(sep=";", header="true", enforceSchema="true", multiLine="true", quote='"',
                     escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv([paths] if isinstance(paths, str) else list(paths)))
    return rows.withColumns({c: F.coalesce(c, F.lit("")) for c in ("bond_type", "issuer")})


def _value_files(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([*_as_text(SERIES_POINTS, ["code"]), SERIES_POINTS["code"]])
    return (spark.read.schema(schema).options(header="true", enforceSchema="true", basePath=folder)
            .csv(folder))


def read_series_files(spark: SparkSession, folder: str, requested: DataFrame) -> DataFrame:
    """Points of the requested series codes, each with its text in ``sent``.

    ``folder`` holds one sub-folder ``code=<code>`` per series. ``requested`` is
    a frame with a column ``code``, best one that a filter has narrowed down:
    its codes then choose the folders at run time, so files of other codes are
    not opened (as long as the requested codes are few enough to broadcast).
    """
    files = _value_files(spark, folder)
    wanted = files.join(requested.select("code").distinct(), "code", "left_semi")
    sent = wanted.select("code", F.struct("ref_date", "value", "published_at").alias("sent"))
    return sent.select("code", *_typed("sent", SERIES_POINTS, ["ref_date", "value", "published_at"]),
                       "sent")


def delivered_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Series codes that have a sub-folder with files in ``folder``, from file names alone."""
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return names.select(
        F.regexp_extract("path", r"/code=(-?[0-9]+)/", 1).try_cast("bigint").alias("code")
    ).where(F.col("code").isNotNull()).distinct()
