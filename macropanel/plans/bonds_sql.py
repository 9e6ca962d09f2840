"""Expected-result SQL (DuckDB dialect) for the bond queries, used to test the Spark plans.

Queries read the raw text view ``bond_quotes``; the survey rate comes from the
view ``survey_forecasts`` where a query needs it.
"""

from macropanel.plans.survey_sql import EXPECTED_REAL_RATE_SQL


def _day_first(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def _decimal_comma(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(,[0-9]+)?') "
            f"THEN CAST(replace({c}, ',', '.') AS DOUBLE) END")


_PARSED = f"""
parsed AS (
    SELECT bond_type, issuer,
           {_day_first('maturity_date')} AS maturity_date,
           {_day_first('base_date')} AS base_date,
           {_decimal_comma('buy_rate')} AS buy_rate,
           {_decimal_comma('sell_rate')} AS sell_rate,
           {_decimal_comma('buy_price')} AS buy_price,
           {_decimal_comma('sell_price')} AS sell_price,
           {_decimal_comma('base_price')} AS base_price
    FROM (SELECT DISTINCT * FROM bond_quotes)
),
quotes AS (SELECT * FROM parsed WHERE maturity_date IS NOT NULL AND base_date IS NOT NULL)"""

TYPED_BOND_QUOTES_SQL = f"WITH {_PARSED} SELECT * FROM quotes"

_QUARTERLY = f"""{_PARSED},
quarterly AS (
    SELECT issuer, bond_type, year(maturity_date) AS maturity_year,
           CAST(date_trunc('quarter', base_date) AS DATE) AS date_quarter,
           avg(buy_rate) AS buy_rate_mean, avg(sell_rate) AS sell_rate_mean, count(*) AS quotes
    FROM quotes GROUP BY ALL
)"""

BOND_QUARTERLY_MEAN_SQL = f"WITH {_QUARTERLY} SELECT * FROM quarterly"

BOND_PROXY_YIELDS_SQL = f"""
WITH {_PARSED}
SELECT issuer, year(maturity_date) AS maturity_year,
       CAST(date_trunc('quarter', base_date) AS DATE) AS date_quarter,
       avg(buy_rate) AS bid_yield, count(*) AS quotes
FROM quotes
WHERE bond_type = 'Inflation-Linked Semiannual' AND buy_rate IS NOT NULL
  AND year(maturity_date) IN (2035, 2045)
GROUP BY ALL
"""

_PAIRS = f"""{_QUARTERLY},
rate AS (SELECT * FROM ({EXPECTED_REAL_RATE_SQL}) WHERE horizon = 4 AND real_rate IS NOT NULL),
pairs AS (
    SELECT r.survey_id, r.economy, q.maturity_year, r.date_quarter, r.real_rate AS r,
           q.buy_rate_mean AS y
    FROM rate r JOIN quarterly q ON q.issuer = r.economy AND q.date_quarter = r.date_quarter
    WHERE q.bond_type = 'Inflation-Linked Semiannual' AND q.buy_rate_mean IS NOT NULL
)"""

BOND_MEAN_SPREAD_SQL = f"""
WITH {_PAIRS}
SELECT survey_id, economy, maturity_year, avg(y - r) AS premium, count(*) AS quarters
FROM pairs GROUP BY ALL
"""

TERM_PREMIUM_ALL_MATURITIES_SQL = f"""
WITH {_PAIRS}
SELECT survey_id, economy, maturity_year, date_quarter,
       y - avg(y - r) OVER (PARTITION BY survey_id, economy, maturity_year) AS adjusted
FROM pairs
"""

BREAKEVEN_INFLATION_SQL = f"""
WITH {_PARSED},
g AS (
    SELECT issuer, year(maturity_date) AS maturity_year,
           CAST(date_trunc('quarter', base_date) AS DATE) AS date_quarter,
           avg(buy_rate) FILTER (WHERE bond_type IN ('Fixed-Rate Zero', 'Fixed-Rate Semiannual'))
               AS nominal,
           avg(buy_rate) FILTER (WHERE bond_type IN ('Inflation-Linked Zero',
                                                     'Inflation-Linked Semiannual')) AS real
    FROM quotes WHERE buy_rate IS NOT NULL GROUP BY ALL
)
SELECT *, ((1 + nominal / 100) / NULLIF(1 + real / 100, 0) - 1) * 100 AS breakeven
FROM g WHERE nominal IS NOT NULL AND real IS NOT NULL
"""

BOND_QUOTES_QUALITY_SQL = f"""
WITH per_row AS (
    SELECT issuer, bond_type, count(*) AS "rows",
           count(*) FILTER (WHERE {_day_first('base_date')} IS NULL) AS bad_base_date,
           count(*) FILTER (WHERE {_day_first('maturity_date')} IS NULL) AS bad_maturity,
           count(*) FILTER (WHERE {_decimal_comma('buy_rate')} IS NULL) AS missing_buy_rate,
           count(*) FILTER (WHERE {_decimal_comma('sell_rate')} IS NULL) AS missing_sell_rate,
           min({_day_first('base_date')}) AS first_quote,
           max({_day_first('base_date')}) AS last_quote
    FROM bond_quotes GROUP BY ALL
),
per_distinct AS (
    SELECT issuer, bond_type, count(*) AS n FROM (SELECT DISTINCT * FROM bond_quotes) GROUP BY ALL
)
SELECT p.issuer, p.bond_type, p."rows", p."rows" - d.n AS repeated_rows, p.bad_base_date,
       p.bad_maturity, p.missing_buy_rate, p.missing_sell_rate, p.first_quote, p.last_quote
FROM per_row p JOIN per_distinct d ON d.issuer = p.issuer AND d.bond_type = p.bond_type
"""

NEUTRAL_TERM_PREMIUM_SQL = f"""
WITH {_PARSED},
y AS (
    SELECT issuer, year(maturity_date) AS maturity_year,
           CAST(date_trunc('quarter', base_date) AS DATE) AS date_quarter,
           avg(buy_rate) AS bid_yield
    FROM quotes
    WHERE bond_type = 'Inflation-Linked Semiannual' AND buy_rate IS NOT NULL
      AND year(maturity_date) IN (2035, 2045)
    GROUP BY ALL
),
rate AS (SELECT * FROM ({EXPECTED_REAL_RATE_SQL}) WHERE horizon = 4 AND real_rate IS NOT NULL),
three AS (
    SELECT r.survey_id, r.economy, r.date_quarter, r.real_rate, a.bid_yield AS y35,
           b.bid_yield AS y45
    FROM rate r
    JOIN y a ON a.issuer = r.economy AND a.date_quarter = r.date_quarter AND a.maturity_year = 2035
    JOIN y b ON b.issuer = r.economy AND b.date_quarter = r.date_quarter AND b.maturity_year = 2045
),
adj AS (
    SELECT survey_id, economy, date_quarter,
           y35 - avg(y35 - real_rate) OVER s AS bond_2035,
           y45 - avg(y45 - real_rate) OVER s AS bond_2045
    FROM three WINDOW s AS (PARTITION BY survey_id, economy)
)
SELECT survey_id, economy, date_quarter, 'bond_2035' AS proxy, bond_2035 AS "values" FROM adj
UNION ALL
SELECT survey_id, economy, date_quarter, 'bond_2045' AS proxy, bond_2045 AS "values" FROM adj
"""

# Every point below a term is paired with every point above it; the nearest pair counts.
FORWARD_REAL_RATE_SQL = f"""
WITH {_PARSED},
curve AS (
    SELECT issuer, CAST(date_trunc('quarter', base_date) AS DATE) AS date_quarter,
           maturity_date - CAST(date_trunc('quarter', base_date) AS DATE) AS term,
           avg(buy_rate) AS y
    FROM quotes
    WHERE bond_type = 'Inflation-Linked Semiannual' AND buy_rate IS NOT NULL
    GROUP BY ALL
),
between_points AS (
    SELECT a.issuer, a.date_quarter, t.days,
           a.y + (b.y - a.y) * (t.days - a.term) / (b.term - a.term) AS rate
    FROM curve a JOIN curve b USING (issuer, date_quarter),
         (VALUES (1826.25::DOUBLE), (3652.5::DOUBLE)) AS t(days)
    WHERE a.term < t.days AND b.term > t.days
    QUALIFY row_number() OVER (PARTITION BY a.issuer, a.date_quarter, t.days
                               ORDER BY a.term DESC, b.term) = 1
)
SELECT f.issuer, f.date_quarter, f.rate AS real_5y, l.rate AS real_10y,
       CASE WHEN f.rate <> -100
            THEN ((1 + l.rate / 100) * (1 + l.rate / 100) / (1 + f.rate / 100) - 1) * 100 END AS forward_5y5y
FROM between_points f JOIN between_points l USING (issuer, date_quarter)
WHERE f.days < 2000 AND l.days > 2000
"""
