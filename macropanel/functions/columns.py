"""Scalar column functions.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time. Divisions use
``try_divide`` so a zero divisor gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Spreadsheet serial days count from this date (serial 43831 is 2020-01-01).
SPREADSHEET_EPOCH = "1899-12-30"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so means and extremes skip it like a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def fisher_real_rate(nominal: ColumnOrName, inflation: ColumnOrName) -> Column:
    """Exact Fisher real rate in percent: ((1 + i/100) / (1 + pi/100) - 1) * 100.

    NULL when inflation is -100 percent (the divisor is zero).
    """
    growth = F.try_divide(1 + _col(nominal) / 100, 1 + _col(inflation) / 100)
    return (growth - 1) * 100


def percent_gap(actual: ColumnOrName, trend: ColumnOrName) -> Column:
    """Gap of a level from its trend in percent of trend; NULL for a zero trend."""
    return (F.try_divide(_col(actual), _col(trend)) - 1) * 100


def year_plus_text(d: ColumnOrName, n: int | Column) -> Column:
    """Calendar year of a date plus ``n``, as text (the survey target-year form)."""
    return (F.year(_col(d)) + n).cast("string")


def year_text_is(text: ColumnOrName, d: ColumnOrName, n: int | Column) -> Column:
    """True when the text is exactly the decimal year of ``d`` plus ``n``.

    Text such as ' 2027' or '2027.0' never matches.
    """
    return _col(text) == year_plus_text(d, n)


def to_month(d: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def to_quarter(d: ColumnOrName) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(_col(d), "quarter")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_timestamp(c: ColumnOrName) -> Column:
    """Parse an ISO date and time as an instant, in UTC unless the text names a zone; else NULL."""
    c = _col(c)
    zoned = c.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(zoned, c).otherwise(F.concat(c, F.lit("Z"))).try_cast("timestamp")


def day_first_date(c: ColumnOrName) -> Column:
    """Parse 'dd/mm/yyyy' text as a real calendar date; anything else is NULL.

    ISO text, impossible days such as 31/02/2023 and NULL all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "dd/MM/yyyy"))


def decimal_comma_number(c: ColumnOrName) -> Column:
    """Parse text with a decimal comma ('6,15', '13662,02'); anything else is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[+-]?[0-9]+(,[0-9]+)?$"),
        F.regexp_replace(c, ",", ".").try_cast("double"),
    )


def decimal_number(c: ColumnOrName) -> Column:
    """Parse a number written with '.' or ',' as decimal mark, with or without an exponent; spaces around it are ignored."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?$"),
        F.regexp_replace(t, ",", ".").try_cast("double"),
    )


def quarter_cell(c: ColumnOrName) -> Column:
    """First day of the calendar quarter named by a sheet cell, or NULL.

    Accepts 'yyyyQn' (n from 1 to 4), text starting with an ISO date
    'yyyy-mm-dd' (such as '2020-01-01 00:00:00'), and a whole number read as a
    spreadsheet serial day.
    """
    t = F.trim(_col(c))
    year_q = F.regexp_extract(t, r"^([0-9]{4})Q([1-4])$", 1)
    q = F.regexp_extract(t, r"^([0-9]{4})Q([1-4])$", 2)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    serial = F.when(t.rlike(r"^[0-9]{1,7}$"), t.cast("int"))
    from_quarter = F.make_date(year_q.cast("int"), q.cast("int") * 3 - 2, F.lit(1))
    from_iso = F.try_to_date(iso, "yyyy-MM-dd")
    from_serial = F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), serial)
    return (
        F.when(year_q != "", from_quarter)
        .when(iso != "", to_quarter(from_iso))
        .when(serial.isNotNull(), to_quarter(from_serial))
    )
