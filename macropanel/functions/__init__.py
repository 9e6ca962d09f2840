"""Column expressions: rates, periods and text parsing, all JVM-side built-ins."""

from macropanel.functions.columns import (
    day_first_date,
    decimal_comma_number,
    decimal_number,
    fisher_real_rate,
    nan_to_null,
    percent_gap,
    quarter_cell,
    year_plus_text,
    to_month,
    to_quarter,
    utc_date,
    utc_timestamp,
    year_text_is,
)

__all__ = [
    "day_first_date",
    "decimal_comma_number",
    "decimal_number",
    "fisher_real_rate",
    "nan_to_null",
    "percent_gap",
    "quarter_cell",
    "year_plus_text",
    "to_month",
    "to_quarter",
    "utc_date",
    "utc_timestamp",
    "year_text_is",
]
