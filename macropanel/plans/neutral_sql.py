"""Expected-result SQL (DuckDB dialect) for neutral-rate queries that need no trend filter."""

from macropanel.plans.survey_sql import EXPECTED_REAL_RATE_SQL

NEUTRAL_RATE_REGION_SUMMARY_SQL = f"""
WITH er AS ({EXPECTED_REAL_RATE_SQL}),
four AS (
    SELECT a.survey_id, a.economy, a.date_quarter, a.real_rate
    FROM er a JOIN er b
      ON a.survey_id = b.survey_id AND a.economy = b.economy AND a.date_quarter = b.date_quarter
     AND a.horizon = 4 AND b.horizon = 1
    WHERE a.real_rate IS NOT NULL
),
per_economy AS (SELECT economy, date_quarter, avg(real_rate) AS economy_rate FROM four GROUP BY ALL)
SELECT e.region, p.date_quarter, count(*) AS economies, avg(p.economy_rate) AS mean_rate
FROM per_economy p JOIN economies e USING (economy)
GROUP BY ALL
"""

ORPHAN_ECONOMY_CODES_SQL = """
SELECT 'survey_forecasts.economy' AS source, economy, count(*) AS "rows" FROM survey_forecasts
WHERE economy NOT IN (SELECT economy FROM economies) GROUP BY ALL
UNION ALL
SELECT 'series_catalog.economy', economy, count(*) FROM series_catalog
WHERE economy NOT IN (SELECT economy FROM economies) GROUP BY ALL
UNION ALL
SELECT 'bond_quotes.issuer', issuer, count(*) FROM bond_quotes
WHERE issuer NOT IN (SELECT economy FROM economies) GROUP BY ALL
UNION ALL
SELECT 'gap_sheet_cells.economy', economy, count(*) FROM gap_sheet_cells
WHERE economy NOT IN (SELECT economy FROM economies) GROUP BY ALL
"""
