"""Reference SQL (DuckDB dialect) for the writing jobs in :mod:`churnwise.plans.tables`:
what each table holds after the job's writes."""

from churnwise.plans.activity_sql import LATEST_SNAPSHOT_CTE
from churnwise.plans.events_sql import DISTINCT_EVENT_TOTALS
from churnwise.plans.quality_sql import USAGE_RECORDS
from churnwise.schemas import ACTIVITY_COLUMNS, CRM_COLUMNS

LAND_USAGE_JSON = f"""
SELECT ds, company_id, date, active_users, events FROM ({USAGE_RECORDS})
WHERE ds <> DATE '2025-03-20'
"""

APPEND_USAGE_STAGING = """
SELECT company_id, date, active_users, events, ds FROM usage_daily
UNION ALL
SELECT company_id, date, active_users, events, ds FROM usage_daily WHERE ds <= DATE '2025-01-31'
"""

EVENTS_PARTITIONED_WRITE = "SELECT * FROM fact_events"

EVENTS_CLUSTERED_WRITE = "SELECT * FROM fact_events"

INSERT_ACTIVITY = """
SELECT CAST(NULL AS DATE) AS activity_date, CAST(NULL AS VARCHAR) AS company_id,
       CAST(NULL AS VARCHAR) AS company_name, CAST(NULL AS VARCHAR) AS country,
       CAST(NULL AS VARCHAR) AS industry_tag, CAST(NULL AS TIMESTAMP) AS last_contact_at,
       CAST(NULL AS INTEGER) AS active_users, CAST(NULL AS INTEGER) AS events,
       CAST(NULL AS BIGINT) AS active_users_7d, CAST(NULL AS BOOLEAN) AS is_churn_risk,
       CAST(NULL AS TIMESTAMPTZ) AS record_loaded_at
WHERE false
"""


def _staged_activity(ds_filter: str, loaded_at: str) -> str:
    return f"""
SELECT s.date AS activity_date, s.company_id, l.name AS company_name, l.country, l.industry_tag,
       l.last_contact_at, s.active_users, s.events,
       CAST((SELECT sum(v.active_users) FROM staged v
             WHERE v.company_id = s.company_id AND v.date BETWEEN s.date - 6 AND s.date) AS BIGINT)
           AS active_users_7d,
       coalesce((SELECT sum(v.active_users) FROM staged v
                 WHERE v.company_id = s.company_id AND v.date BETWEEN s.date - 6 AND s.date) = 0, false)
           AS is_churn_risk,
       TIMESTAMPTZ '{loaded_at}' AS record_loaded_at
FROM staged s LEFT JOIN latest l ON s.company_id = l.company_id
""".replace("staged", f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, date "
                      f"ORDER BY ds DESC NULLS LAST, active_users DESC NULLS LAST, events DESC NULLS LAST) AS rn "
                      f"FROM usage_daily WHERE company_id IS NOT NULL AND date IS NOT NULL {ds_filter}) "
                      f"WHERE rn = 1)")


UPSERT_ACTIVITY = f"""
WITH {LATEST_SNAPSHOT_CTE},
before AS ({_staged_activity("AND ds <= DATE '2025-02-28'", "2025-03-01 00:00:00+00")}),
batch AS (SELECT * FROM ({_staged_activity("", "2025-04-01 00:00:00+00")})
          WHERE activity_date >= DATE '2025-02-20')
SELECT * FROM batch
UNION ALL
SELECT * FROM before b
WHERE NOT EXISTS (SELECT 1 FROM batch n WHERE n.company_id = b.company_id
                  AND n.activity_date = b.activity_date)
"""

EVENTS_DAILY_REFRESH = """
WITH before AS (
    SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events
    FROM (SELECT DISTINCT company_id, date, event_id, events FROM fact_events
          WHERE ingested_at < TIMESTAMPTZ '2025-03-01 00:00:00+00') GROUP BY ALL),
fresh AS (
    SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events
    FROM (SELECT DISTINCT company_id, date, event_id, events FROM fact_events
          WHERE date BETWEEN DATE '2025-02-20' AND DATE '2025-03-31') GROUP BY ALL)
SELECT * FROM fresh
UNION ALL
SELECT * FROM before WHERE date NOT BETWEEN DATE '2025-02-20' AND DATE '2025-03-31'
"""

EVENTS_DAILY_BACKFILL = DISTINCT_EVENT_TOTALS

_ALL_USAGE = f"""(SELECT company_id, date, active_users, events, ds FROM usage_daily
    UNION ALL SELECT company_id, date, active_users, events, ds FROM ({USAGE_RECORDS}))"""

ACTIVITY_TABLE_BACKFILL_BY_MONTH = f"""
WITH {LATEST_SNAPSHOT_CTE}, all_usage AS {_ALL_USAGE}
{_staged_activity("", "2025-04-01 00:00:00+00").replace("FROM usage_daily", "FROM all_usage")}
"""


def _profile(table: str, rows: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS filled, "
        f"count(DISTINCT {c}) AS distinct_values FROM {rows}" for c in columns)


CATALOG_TABLES = f"""
WITH {LATEST_SNAPSHOT_CTE}, activity AS ({_staged_activity("", "2025-04-01 00:00:00+00")})
{_profile("stg_crm_daily", "crm_daily", CRM_COLUMNS)} UNION ALL
{_profile("stg_product_usage_daily", "usage_daily", ["company_id", "date", "active_users", "events"])} UNION ALL
{_profile("analytics_company_daily_activity", "activity", ACTIVITY_COLUMNS)}
"""

EVENTS_TWO_WAY_WRITE = "SELECT * FROM fact_events"
