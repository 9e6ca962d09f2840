"""macropanel: neutral real interest rate estimation on Spark.

The library turns raw macroeconomic inputs (market-survey forecasts, statistical
series with vintages, treasury quote text and output-gap workbook rows) into
quarterly panels, trend estimates (Hodrick-Prescott, Hamilton regression) and
neutral-rate proxies. Every operator is a lazy DataFrame transformation keyed
by series columns, so the same code serves one economy or thousands of series.
"""

__version__ = "0.1.0"
