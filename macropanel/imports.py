"""Importing deliveries: from the files that publishers send to typed tables and results.

Each import first lands what arrived, as text, in a table of its own
(``delivered``). Files that only one task can read are thereby read once, and
a lost executor does not send the job back to them. From there it writes

* ``quarantine``: unusable rows with a reason and, in ``sent``, their text,
* ``unreadable``: pages or workbooks that could not be read at all,
* ``current``: the typed table, which it returns.

How a delivery is cut into files, and files delivered twice, change nothing.
By default the tables go to a fresh folder in the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import jobs
from macropanel.plans import bonds, gaps, neutral, series, survey
from macropanel.session import new_run_folder, shuffles_sized_for
from macropanel.sources import files
from macropanel.sources.sinks import write_new_table
from macropanel.sources.workbooks import UNREADABLE, read_gap_workbooks


def _survey(spark: SparkSession, pages: files.Paths, out: str, one_page_a_file: bool) -> DataFrame:
    landed = write_new_table(files.read_survey_pages(spark, pages, one_page_a_file), f"{out}/delivered")
    write_new_table(landed.where(F.col("unreadable").isNotNull()).drop("sent"), f"{out}/unreadable")
    records = files.survey_records(landed)
    write_new_table(survey.quarantined_rows(records), f"{out}/quarantine")
    return records


def import_survey_feed(spark: SparkSession, pages: files.Paths, out_dir: str | None = None,
                       one_page_a_file: bool = False) -> DataFrame:
    """The current forecast table from the survey feed's JSON pages."""
    out = out_dir or new_run_folder(spark, "import_survey_feed")
    records = _survey(spark, pages, out, one_page_a_file)
    with shuffles_sized_for(spark, records.count()):
        return write_new_table(survey.current_forecasts(records), f"{out}/current")


def _quotes(spark: SparkSession, quote_files: files.Paths, out: str) -> DataFrame:
    landed = write_new_table(files.read_quote_files(spark, quote_files), f"{out}/delivered")
    write_new_table(bonds.quarantined_quotes(landed), f"{out}/quarantine")
    return landed


def import_quote_files(spark: SparkSession, quote_files: files.Paths, out_dir: str | None = None) -> DataFrame:
    """The typed quote table from the treasury's ``;``-separated files."""
    out = out_dir or new_run_folder(spark, "import_quote_files")
    return write_new_table(bonds.typed_quotes(_quotes(spark, quote_files, out)), f"{out}/current")


def _gap_cells(spark: SparkSession, workbooks: str, out: str, pattern: str) -> DataFrame:
    landed = write_new_table(
        read_gap_workbooks(spark, workbooks, gaps.GAP_SHEET, gaps.FIRST_DATA_ROW - 1, pattern),
        f"{out}/delivered")
    broken = F.col(UNREADABLE).isNotNull()
    write_new_table(landed.where(broken).select("workbook", "economy", "report", UNREADABLE),
                    f"{out}/unreadable")
    cells = landed.where(~broken).drop(UNREADABLE)
    write_new_table(gaps.unparsable_rows(cells), f"{out}/unparsable")
    return cells


def import_gap_workbooks(spark: SparkSession, workbooks: str, out_dir: str | None = None,
                         pattern: str = "*.xlsx") -> DataFrame:
    """Quarterly official gaps from workbooks filed by economy and report.

    Instead of a quarantine, ``unparsable`` counts each workbook's data rows
    that hold text but give no gap.
    """
    out = out_dir or new_run_folder(spark, "import_gap_workbooks")
    cells = _gap_cells(spark, workbooks, out, pattern)
    return write_new_table(gaps.official_gaps(cells), f"{out}/current")


def _points(spark: SparkSession, value_files: str, requested: DataFrame, catalog: DataFrame,
            out: str) -> DataFrame:
    landed = write_new_table(files.read_series_files(spark, value_files, requested), f"{out}/delivered")
    write_new_table(series.quarantined_points(landed, catalog), f"{out}/quarantine")
    return landed


def import_series_files(spark: SparkSession, value_files: str, catalog: DataFrame,
                        out_dir: str | None = None) -> DataFrame:
    """The current value of every catalogued series and period, with the series' name.

    ``value_files`` holds one folder ``code=<code>`` per series. Files of codes
    that the catalog lacks are not opened; ``unknown_codes`` lists these codes.
    """
    out = out_dir or new_run_folder(spark, "import_series_files")
    write_new_table(files.delivered_codes(spark, value_files).join(catalog.select("code"), "code", "left_anti"),
                    f"{out}/unknown_codes")
    requested = catalog.where(F.col("frequency").isin("Q", "M"))
    points = _points(spark, value_files, requested, catalog, out)
    named = series.current_points(points, catalog).join(catalog.select("code", "name"), "code")
    return write_new_table(
        named.select("code", "economy", "name", "frequency", "period", "value", "published_at"),
        f"{out}/current")


def neutral_rates_from_files(spark: SparkSession, survey_pages: files.Paths, quote_files: files.Paths,
                             workbooks: str, value_files: str, catalog: DataFrame,
                             out_dir: str | None = None, workbook_pattern: str = "*.xlsx") -> DataFrame:
    """All five neutral-rate estimates straight from the deliveries.

    GDP series are requested by code, found in the catalog by name. Every
    delivery keeps its own tables (see above) in a sub-folder; ``results`` is
    partitioned by result. Run again in the same folder after a stop, the job
    writes its tables anew and returns one copy of each row.
    """
    out = out_dir or new_run_folder(spark, "neutral_rates_from_files")
    gdp = catalog.where(F.col("name") == series.GDP_NAME)
    estimates = jobs.neutral_estimates(
        spark,
        _survey(spark, survey_pages, f"{out}/survey", False),
        _points(spark, value_files, gdp, gdp, f"{out}/series"),
        gdp,
        _gap_cells(spark, workbooks, f"{out}/gaps", workbook_pattern),
        _quotes(spark, quote_files, f"{out}/quotes"))
    return write_new_table(estimates.select(*neutral.REPORT_COLUMNS), f"{out}/results", ["result"])
