"""Expected-result SQL (DuckDB dialect) for the survey queries, used to test the Spark plans.

Each constant is a complete query over the raw table registered as the view
``survey_forecasts``; it states the result directly, without the Spark code.
"""

_NATURAL_KEY = "survey_id, economy, indicator, indicator_detail, obs_date, target_year, calc_base"

_INVALID = """(obs_date IS NULL OR calc_base IS NULL
     OR NOT coalesce(regexp_full_match(target_year, '[0-9]{4}'), false)
     OR median IS NULL OR isnan(median))"""

# Valid rows, latest revision per natural key, identical repeats once.
_CURRENT = f"""
current AS (
    SELECT * FROM (SELECT DISTINCT * FROM survey_forecasts WHERE NOT {_INVALID})
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY {_NATURAL_KEY})
)"""

CURRENT_SURVEY_FORECASTS_SQL = f"""
WITH {_CURRENT}
SELECT survey_id, economy, indicator, indicator_detail, obs_date, target_year, calc_base,
       mean, median, std_dev, min_value, max_value, respondents, ingested_at,
       CAST(CAST(target_year AS INTEGER) - year(obs_date) AS INTEGER) AS horizon
FROM current
"""

# The horizon h is exact when the target year's text is the decimal text of year + h.
_HORIZON = "CAST(TRY_CAST(target_year AS INTEGER) - year(obs_date) AS INTEGER)"
_EXACT_YEAR_TEXT = "target_year = CAST(TRY_CAST(target_year AS INTEGER) AS VARCHAR)"

SURVEY_HORIZON_ROWS_SQL = f"""
SELECT survey_id, economy, indicator, obs_date, target_year, median, ingested_at,
       {_HORIZON} AS horizon
FROM survey_forecasts
WHERE indicator IN ('CPI', 'Policy rate') AND calc_base = 0 AND obs_date IS NOT NULL
  AND {_EXACT_YEAR_TEXT} AND {_HORIZON} IN (1, 4)
"""

_MONTHLY = f"""{_CURRENT},
monthly AS (
    SELECT survey_id, economy, indicator, indicator_detail, target_year, calc_base,
           CAST(date_trunc('month', obs_date) AS DATE) AS month,
           avg(median) AS median_mean, count(*) AS "rows"
    FROM current GROUP BY ALL
)"""

SURVEY_MONTHLY_MEAN_SQL = f"WITH {_MONTHLY} SELECT * FROM monthly"

SURVEY_QUARTERLY_MEAN_SQL = f"""
WITH {_MONTHLY}
SELECT survey_id, economy, indicator, indicator_detail, target_year, calc_base,
       CAST(date_trunc('quarter', month) AS DATE) AS date_quarter,
       avg(median_mean) AS value, CAST(count(*) AS INTEGER) AS months
FROM monthly GROUP BY ALL
"""

SURVEY_MONTHLY_REAL_RATE_SQL = f"""
WITH {_MONTHLY},
pairs AS (
    SELECT survey_id, economy, target_year, calc_base, month,
           max(median_mean) FILTER (WHERE indicator = 'CPI') AS cpi,
           max(median_mean) FILTER (WHERE indicator = 'Policy rate') AS policy_rate
    FROM monthly
    WHERE indicator_detail IS NULL AND indicator IN ('CPI', 'Policy rate')
    GROUP BY ALL
    HAVING count(*) FILTER (WHERE indicator = 'CPI') > 0
       AND count(*) FILTER (WHERE indicator = 'Policy rate') > 0
)
SELECT *, ((1 + policy_rate / 100) / NULLIF(1 + cpi / 100, 0) - 1) * 100 AS real_rate FROM pairs
"""


def _real_rate_sql(by: str, horizons: str, calc_bases: str) -> str:
    return f"""
WITH kept AS (
    SELECT DISTINCT *, {_HORIZON} AS horizon
    FROM survey_forecasts
    WHERE indicator IN ('CPI', 'Policy rate') AND calc_base IN ({calc_bases})
      AND obs_date IS NOT NULL AND median IS NOT NULL AND NOT isnan(median)
      AND {_EXACT_YEAR_TEXT} AND {_HORIZON} IN ({horizons})
),
cur AS (
    SELECT * FROM kept
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY {_NATURAL_KEY})
),
monthly AS (
    SELECT {by}, horizon, date_trunc('month', obs_date) AS month,
           avg(median) FILTER (WHERE indicator = 'CPI') AS cpi,
           avg(median) FILTER (WHERE indicator = 'Policy rate') AS pol
    FROM cur GROUP BY ALL
)
SELECT {by}, horizon, CAST(date_trunc('quarter', month) AS DATE) AS date_quarter,
       avg(((1 + pol / 100) / NULLIF(1 + cpi / 100, 0) - 1) * 100) AS real_rate
FROM monthly WHERE cpi IS NOT NULL AND pol IS NOT NULL
GROUP BY ALL
"""


EXPECTED_REAL_RATE_SQL = _real_rate_sql("survey_id, economy", "1, 4", "0")
REAL_RATE_TERM_STRUCTURE_SQL = _real_rate_sql("survey_id, economy, calc_base", "0, 1, 2, 3, 4",
                                              "0, 1")
EXPECTED_REAL_RATE_ECONOMY_SQL = _real_rate_sql("economy", "1, 4", "0")

SURVEY_CONSENSUS_SQL = f"""
WITH {_MONTHLY}
SELECT economy, indicator, target_year, month, avg(median_mean) AS consensus,
       count(DISTINCT survey_id) AS surveys, max(median_mean) - min(median_mean) AS spread
FROM monthly WHERE calc_base = 0 AND indicator_detail IS NULL
GROUP BY ALL
"""

SURVEY_DISPERSION_SQL = f"""
WITH {_CURRENT}
SELECT survey_id, economy, indicator, indicator_detail, target_year,
       CAST(date_trunc('quarter', obs_date) AS DATE) AS date_quarter,
       avg(CASE WHEN NOT isnan(std_dev) THEN std_dev END) AS std_mean,
       max(CASE WHEN NOT isnan(max_value) THEN max_value END)
         - min(CASE WHEN NOT isnan(min_value) THEN min_value END) AS range,
       avg(respondents) AS respondents_mean, count(*) AS "rows"
FROM current WHERE calc_base = 0
GROUP BY ALL
"""

SURVEY_REVISIONS_SQL = f"""
WITH {_MONTHLY}
SELECT survey_id, economy, indicator, indicator_detail, target_year, month, median_mean,
       lag(month) OVER w AS prev_month, median_mean - lag(median_mean) OVER w AS change
FROM monthly WHERE calc_base = 0
WINDOW w AS (PARTITION BY survey_id, economy, indicator, indicator_detail, target_year
             ORDER BY month)
"""

SURVEY_LATEST_SQL = f"""
WITH {_CURRENT}
SELECT survey_id, economy, indicator, indicator_detail, target_year, calc_base, obs_date,
       median, mean, respondents
FROM current
QUALIFY obs_date = max(obs_date) OVER (
    PARTITION BY survey_id, economy, indicator, indicator_detail, target_year, calc_base)
"""

SURVEY_QUALITY_SQL = f"""
WITH raw AS (SELECT *, {_INVALID} AS invalid FROM survey_forecasts),
per_row AS (
    SELECT survey_id, economy, count(*) AS "rows",
           count(*) FILTER (WHERE invalid) AS invalid_rows,
           count(*) FILTER (WHERE indicator NOT IN ('CPI', 'Policy rate', 'GDP growth', 'FX rate',
               'Wholesale prices', 'Trade balance', 'Primary balance', 'Administered prices'))
               AS odd_labels,
           count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - obs_date > 30)
               AS late_rows,
           min(obs_date) AS first_obs, max(obs_date) AS last_obs
    FROM raw GROUP BY ALL
),
d AS (SELECT DISTINCT * FROM raw),
per_distinct AS (
    SELECT survey_id, economy, count(*) AS distinct_rows,
           count(*) FILTER (WHERE NOT invalid) AS distinct_valid
    FROM d GROUP BY ALL
),
cur AS (
    SELECT survey_id, economy, count(*) AS current_rows FROM (
        SELECT * FROM d WHERE NOT invalid
        QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY {_NATURAL_KEY})
    ) GROUP BY ALL
)
SELECT p.survey_id, p.economy, p."rows", p."rows" - d.distinct_rows AS repeated_rows,
       p.invalid_rows, d.distinct_valid - coalesce(c.current_rows, 0) AS superseded_rows,
       p.odd_labels, p.late_rows, p.first_obs, p.last_obs
FROM per_row p JOIN per_distinct d USING (survey_id, economy)
LEFT JOIN cur c USING (survey_id, economy)
"""

SURVEY_HORIZON_COVERAGE_SQL = f"""
WITH {_CURRENT},
dated AS (
    SELECT survey_id, economy, calc_base, indicator,
           CAST(date_trunc('month', obs_date) AS DATE) AS month,
           CAST(target_year AS INTEGER) - year(obs_date) AS ahead
    FROM current WHERE calc_base IN (0, 1)
),
months AS (SELECT DISTINCT survey_id, economy, calc_base, month FROM dated),
grid AS (SELECT m.*, CAST(h.horizon AS INTEGER) AS horizon FROM months m, range(5) AS h(horizon))
SELECT g.survey_id, g.economy, g.calc_base, g.month, g.horizon,
       count(*) FILTER (d.indicator = 'CPI') AS cpi_rows,
       count(*) FILTER (d.indicator = 'Policy rate') AS policy_rows,
       count(*) FILTER (d.indicator = 'CPI') > 0
           AND count(*) FILTER (d.indicator = 'Policy rate') > 0 AS covered
FROM grid g LEFT JOIN dated d
  ON d.survey_id = g.survey_id AND d.economy = g.economy AND d.calc_base = g.calc_base
 AND d.month = g.month AND d.ahead = g.horizon
GROUP BY ALL
"""
