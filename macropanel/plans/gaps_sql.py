"""Expected-result SQL (DuckDB dialect) for the official-gap queries, used to test the Spark plans.

Queries read the raw view ``gap_sheet_cells``.
"""

_OFFICIAL = """
cells AS (
    SELECT economy, report, trim(cell_a) AS a, trim(cell_b) AS b
    FROM gap_sheet_cells WHERE sheet = 'Chart 2.2.4' AND row_number >= 10
),
parsed AS (
    SELECT economy, report,
           CASE WHEN regexp_full_match(a, '[0-9]{4}Q[1-4]')
                  THEN make_date(CAST(substr(a, 1, 4) AS INTEGER), CAST(substr(a, 6, 1) AS INTEGER) * 3 - 2, 1)
                WHEN regexp_matches(a, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(date_trunc('quarter', try_strptime(substr(a, 1, 10), '%Y-%m-%d')) AS DATE)
                WHEN regexp_full_match(a, '[0-9]{1,7}')
                  THEN CAST(date_trunc('quarter', DATE '1899-12-30' + CAST(a AS INTEGER)) AS DATE)
           END AS date_quarter,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+([.,][0-9]+)?')
                THEN CAST(replace(b, ',', '.') AS DOUBLE) END AS gap
    FROM cells
),
official AS (
    SELECT economy, report, date_quarter, avg(gap) AS gap, count(*) AS cells
    FROM parsed WHERE date_quarter IS NOT NULL AND gap IS NOT NULL GROUP BY ALL
)"""

OFFICIAL_GAPS_SQL = f"WITH {_OFFICIAL} SELECT * FROM official"

OFFICIAL_GAP_LATEST_SQL = f"""
WITH {_OFFICIAL}
SELECT economy, date_quarter, max(report) AS report, arg_max(gap, report) AS gap
FROM official GROUP BY ALL
"""

GAP_REVISION_BY_REPORT_SQL = f"""
WITH {_OFFICIAL}
SELECT economy, report, date_quarter, gap, lag(report) OVER w AS prev_report,
       lag(gap) OVER w AS prev_gap, gap - lag(gap) OVER w AS revision
FROM official
WINDOW w AS (PARTITION BY economy, date_quarter ORDER BY report)
"""
