"""Expected-result SQL (DuckDB dialect) for the series queries, used to test the Spark plans.

Queries read the raw views ``series_points`` and ``series_catalog``.
"""

# Valid points of catalogued codes with their period, then the mean of the
# distinct values carried by each vintage.
_PER_VINTAGE = """
valid AS (
    SELECT p.code, c.economy, c.frequency,
           CASE c.frequency WHEN 'Q' THEN CAST(date_trunc('quarter', p.ref_date) AS DATE)
                            WHEN 'M' THEN CAST(date_trunc('month', p.ref_date) AS DATE) END AS period,
           p.value, p.published_at
    FROM series_points p JOIN series_catalog c USING (code)
    WHERE p.ref_date IS NOT NULL AND p.value IS NOT NULL AND NOT isnan(p.value)
),
per_vintage AS (
    SELECT code, economy, frequency, period, published_at, avg(DISTINCT value) AS value
    FROM valid WHERE period IS NOT NULL GROUP BY ALL
)"""

_CURRENT = f"""{_PER_VINTAGE},
current AS (
    SELECT code, economy, frequency, period, arg_max(value, published_at) AS value,
           max(published_at) AS published_at
    FROM per_vintage GROUP BY ALL
)"""

CURRENT_SERIES_POINTS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

SERIES_VINTAGE_REVISIONS_SQL = f"""
WITH {_PER_VINTAGE}
SELECT code, period, min(published_at) AS first_published, max(published_at) AS latest_published,
       arg_min(value, published_at) AS first_value, arg_max(value, published_at) AS latest_value,
       count(*) AS vintages,
       arg_max(value, published_at) - arg_min(value, published_at) AS revision
FROM per_vintage GROUP BY code, period
"""

SERIES_QUARTERLY_MEAN_SQL = f"""
WITH {_CURRENT}
SELECT code, CAST(date_trunc('quarter', period) AS DATE) AS date_quarter, avg(value) AS value,
       CAST(count(*) AS INTEGER) AS months
FROM current WHERE frequency = 'M' GROUP BY ALL
"""

SERIES_MISSING_QUARTERS_SQL = f"""
WITH {_CURRENT},
span AS (
    SELECT code, economy, min(period) AS first, max(period) AS last
    FROM current WHERE frequency = 'Q' GROUP BY ALL
),
every AS (
    SELECT code, economy,
           CAST(unnest(generate_series(first, last, INTERVAL 3 MONTH)) AS DATE) AS date_quarter
    FROM span
)
SELECT e.code, e.economy, e.date_quarter FROM every e
ANTI JOIN current c ON c.code = e.code AND c.period = e.date_quarter
"""

SERIES_LAG_MATRIX_SQL = f"""
WITH {_CURRENT}
SELECT code, period, value,
       lag(value, 8) OVER w AS lag8, lag(value, 9) OVER w AS lag9,
       lag(value, 10) OVER w AS lag10, lag(value, 11) OVER w AS lag11
FROM current WHERE frequency = 'Q'
WINDOW w AS (PARTITION BY code ORDER BY period)
"""

SERIES_QUASI_DIFFERENCE_SQL = f"""
WITH {_CURRENT}
SELECT code, period, value, lag(value) OVER w AS prev_value,
       value - 0.84 * lag(value) OVER w AS qdiff
FROM current
WINDOW w AS (PARTITION BY code ORDER BY period)
"""

SERIES_DEMEAN_SQL = f"""
WITH {_CURRENT}
SELECT code, period, value, avg(value) OVER (PARTITION BY code) AS series_mean,
       value - avg(value) OVER (PARTITION BY code) AS demeaned
FROM current
"""

MACRO_SERIES_PANEL_SQL = f"""
WITH {_CURRENT},
chosen AS (
    SELECT economy, name, min(code) AS code FROM series_catalog
    WHERE name IN ('GDP at market prices, volume index, seasonally adjusted',
                   'Household consumption, volume index, seasonally adjusted',
                   'Industrial production, volume index', 'Unemployment rate')
    GROUP BY ALL
),
quarterly AS (
    SELECT c.economy, h.name, CAST(date_trunc('quarter', c.period) AS DATE) AS date_quarter,
           avg(c.value) AS value
    FROM current c JOIN chosen h USING (code) GROUP BY ALL
),
gdp AS (SELECT * FROM quarterly WHERE name LIKE 'GDP%'),
consumption AS (SELECT * FROM quarterly WHERE name LIKE 'Household%'),
production AS (SELECT * FROM quarterly WHERE name LIKE 'Industrial%'),
unemployment AS (SELECT * FROM quarterly WHERE name LIKE 'Unemployment%')
SELECT economy, date_quarter, g.value AS gdp, c.value AS consumption, p.value AS production,
       u.value AS unemployment
FROM gdp g FULL JOIN consumption c USING (economy, date_quarter)
FULL JOIN production p USING (economy, date_quarter)
FULL JOIN unemployment u USING (economy, date_quarter)
"""
