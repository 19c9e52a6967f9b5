"""Reference SQL (DuckDB dialect) for :mod:`churnwise.plans.monitored`: the log of all runs."""

from churnwise.plans.quality_sql import PAYLOAD_SCHEMA_CHECK, USAGE_RECORDS

MONITORED_DAILY_RUNS = f"""
WITH loads AS (
    SELECT ds, company_id, date FROM usage_daily
    UNION ALL SELECT ds, company_id, date FROM ({USAGE_RECORDS})),
days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2024-10-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
counted AS (
    SELECT ds, (SELECT count(*) FROM loads l WHERE l.ds = d.ds) AS records,
           (SELECT count(*) FROM loads l WHERE l.ds = d.ds - 1) AS prev_records FROM days d),
judged AS (
    SELECT *, CASE WHEN ds IN (SELECT ds FROM ({PAYLOAD_SCHEMA_CHECK}) WHERE issue = 'bad_body') THEN 'unreadable_body'
                   WHEN records = 0 THEN 'no_records'
                   WHEN records * 100 < prev_records * 90 THEN 'volume_drop' END AS failed_check
    FROM counted),
first_staged AS (
    SELECT min(ds) AS ds FROM loads
    WHERE company_id IS NOT NULL AND date IS NOT NULL
      AND (ds < DATE '2024-10-01' OR ds IN (SELECT ds FROM judged WHERE failed_check IS NULL))
    GROUP BY company_id, date)
SELECT ds, records, prev_records, CASE WHEN failed_check IS NULL THEN 'success' ELSE 'failed' END AS status,
       failed_check, (SELECT count(*) FROM first_staged f WHERE f.ds <= j.ds) AS target_rows
FROM judged j
"""
