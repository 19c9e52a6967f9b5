"""Reference SQL (DuckDB dialect) for the jobs in :mod:`churnwise.plans.quality`.

The payload constants parse the raw bodies with DuckDB's own JSON functions,
an independent reading of the same records.
"""

from churnwise.plans.events_sql import DAILY_EVENT_TOTALS, DEDUPED_EVENT_TOTALS, UTC_DAILY_EVENT_TOTALS
from churnwise.plans.activity_sql import USAGE_LATEST_CTE


def _day_grid(start: str, end: str, every: int, name: str) -> str:
    return f"""(SELECT CAST(d AS DATE) AS {name}
        FROM unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL {every} DAY)) AS t(d))"""


def _load_check(table: str, col: str, start: str, end: str, every: int) -> str:
    return f"""
SELECT g.{col}, CAST(count(t.{col}) AS BIGINT) AS rows, count(t.{col}) > 0 AS passed
FROM {_day_grid(start, end, every, col)} g LEFT JOIN {table} t ON t.{col} = g.{col}
GROUP BY g.{col}
"""


USAGE_LOAD_CHECK = _load_check("usage_daily", "ds", "2024-10-01", "2025-03-17", 1)
CRM_LOAD_CHECK = _load_check("crm_daily", "load_date", "2024-10-01", "2025-03-31", 7)


def _key_check(select: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return f"""
SELECT {cols}, CAST(count(*) AS BIGINT) AS rows FROM ({select})
GROUP BY {cols} HAVING count(*) > 1 OR {nulls}
"""


ACTIVITY_KEY_CHECK = _key_check("SELECT company_id, date AS activity_date FROM usage_daily",
                                ["company_id", "activity_date"])
EVENT_KEY_CHECK = _key_check("SELECT * FROM fact_events", ["company_id", "date", "event_id"])
CRM_KEY_CHECK = _key_check("SELECT * FROM crm_daily", ["company_id", "load_date"])

USAGE_VOLUME_DROP = f"""
WITH counts AS (SELECT ds, count(*) AS n FROM usage_daily GROUP BY ds),
days AS {_day_grid("2024-10-01", "2025-03-17", 1, "ds")}
SELECT d.ds, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, CAST(coalesce(p.n, 0) AS BIGINT) AS prev_rows,
       coalesce(c.n, 0) * 100 < coalesce(p.n, 0) * 90 AS flagged
FROM days d LEFT JOIN counts c ON c.ds = d.ds LEFT JOIN counts p ON p.ds = d.ds - 1
"""

USAGE_MISSING_DAYS = """
WITH keyed AS (SELECT company_id, date FROM usage_daily WHERE company_id IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT company_id, min(date) AS first FROM keyed GROUP BY company_id
           HAVING min(date) <= DATE '2025-03-17'),
grid AS (SELECT company_id, CAST(d AS DATE) AS date
         FROM firsts, unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2025-03-17',
                                             INTERVAL 1 DAY)) AS t(d))
SELECT g.company_id, g.date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.company_id = g.company_id AND k.date = g.date)
"""

USAGE_EVENT_RECONCILIATION = f"""
WITH {USAGE_LATEST_CTE},
facts AS ({UTC_DAILY_EVENT_TOTALS})
SELECT coalesce(a.company_id, f.company_id) AS company_id, coalesce(a.date, f.utc_date) AS date,
       a.events AS api_events, f.events AS fact_events,
       CASE WHEN f.company_id IS NULL THEN 'api_only'
            WHEN a.company_id IS NULL THEN 'facts_only'
            WHEN a.events IS NOT DISTINCT FROM f.events THEN 'match'
            ELSE 'mismatch' END AS status
FROM latest_usage a
FULL OUTER JOIN (SELECT * FROM facts WHERE company_id IS NOT NULL) f
  ON a.company_id = f.company_id AND a.date = f.utc_date
"""

EVENT_SPIKE_CHECK = """
WITH totals AS (
    SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events FROM fact_events
    GROUP BY ALL HAVING company_id IS NOT NULL AND sum(events) IS NOT NULL),
scored AS (
    SELECT t.company_id, t.date, t.events,
        (SELECT CAST(count(*) AS BIGINT) FROM totals p
         WHERE p.company_id = t.company_id AND p.date BETWEEN t.date - 7 AND t.date - 1) AS prior_days,
        (SELECT CAST(sum(p.events) AS BIGINT) FROM totals p
         WHERE p.company_id = t.company_id AND p.date BETWEEN t.date - 7 AND t.date - 1) AS prior_total
    FROM totals t)
SELECT * FROM scored WHERE prior_days >= 3 AND events * prior_days > 3 * prior_total
"""

COUNTED_RESPONSES_CTE = """
counted AS (
    SELECT shard, ds, page, body FROM (
        SELECT *, row_number() OVER (PARTITION BY shard, ds, page
                                     ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM usage_responses WHERE status = 200)
    WHERE rn = 1),
classified AS (
    SELECT *,
        CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad'
             WHEN NOT list_contains(json_keys(body), 'usage') THEN 'no_usage'
             WHEN json_type(body, '$.usage') <> 'ARRAY' THEN 'bad'
             ELSE 'ok' END AS body_kind
    FROM counted),
elements AS (
    SELECT shard, ds, page, el, json_keys(el) AS keys
    FROM (SELECT shard, ds, page, unnest(CAST(json_extract(body, '$.usage') AS JSON[])) AS el
          FROM classified WHERE body_kind = 'ok')
    WHERE json_type(el) = 'OBJECT')
"""

INT_FIELD = """CASE WHEN NOT list_contains(keys, '{f}') THEN 0
     WHEN regexp_full_match(json_extract_string(el, '$.{f}'), '[+-]?[0-9]+')
     THEN TRY_CAST(json_extract_string(el, '$.{f}') AS INTEGER) END"""

DATE_FIELD = """CASE WHEN NOT list_contains(keys, 'date') THEN ds
     WHEN json_type(el, '$.date') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(el, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
     THEN TRY_CAST(left(json_extract_string(el, '$.date'), 10) AS DATE) END"""

USAGE_RECORDS = f"""
WITH {COUNTED_RESPONSES_CTE}
SELECT shard, ds, page, json_extract_string(el, '$.company_id') AS company_id,
       {DATE_FIELD} AS date,
       {INT_FIELD.format(f='active_users')} AS active_users,
       {INT_FIELD.format(f='events')} AS events
FROM elements
"""

PAYLOAD_SCHEMA_CHECK = f"""
WITH {COUNTED_RESPONSES_CTE},
records AS (
    SELECT ds, keys, el, {DATE_FIELD} AS date,
           {INT_FIELD.format(f='active_users')} AS active_users,
           {INT_FIELD.format(f='events')} AS events
    FROM elements),
findings AS (
    SELECT ds, 'bad_body' AS issue, 'body' AS field FROM classified WHERE body_kind = 'bad'
    UNION ALL
    SELECT ds, 'absent_usage', 'usage' FROM classified WHERE body_kind = 'no_usage'
    UNION ALL
    SELECT ds, 'absent_field', f FROM records, unnest(['company_id', 'date', 'active_users', 'events']) AS t(f)
    WHERE NOT list_contains(keys, f)
    UNION ALL
    SELECT ds, 'unknown_field', k FROM records, unnest(keys) AS t(k)
    WHERE k NOT IN ('company_id', 'date', 'active_users', 'events')
    UNION ALL
    SELECT ds, 'uncastable', 'date' FROM records
    WHERE list_contains(keys, 'date') AND json_type(el, '$.date') <> 'NULL' AND date IS NULL
    UNION ALL
    SELECT ds, 'uncastable', 'active_users' FROM records
    WHERE list_contains(keys, 'active_users') AND json_type(el, '$.active_users') <> 'NULL'
      AND active_users IS NULL
    UNION ALL
    SELECT ds, 'uncastable', 'events' FROM records
    WHERE list_contains(keys, 'events') AND json_type(el, '$.events') <> 'NULL' AND events IS NULL)
SELECT ds, issue, field, CAST(count(*) AS BIGINT) AS n FROM findings GROUP BY ALL
"""

USAGE_QUARANTINE = """
SELECT *, CASE WHEN company_id IS NULL THEN 'null_company_id' ELSE 'null_date' END AS reason
FROM usage_daily WHERE company_id IS NULL OR date IS NULL
"""

QUALITY_ALERTS = f"""
WITH records AS ({USAGE_RECORDS}),
payload AS ({PAYLOAD_SCHEMA_CHECK}),
landed AS (SELECT ds, company_id, date FROM usage_daily
           UNION ALL SELECT ds, company_id, date FROM records),
days AS {_day_grid("2024-10-01", "2025-03-31", 1, "ds")},
counts AS (SELECT ds, count(*) AS n FROM landed GROUP BY ds),
pk AS (SELECT ds, count(*) AS n FROM (
          SELECT ds, company_id, date FROM landed GROUP BY ALL
          HAVING count(*) > 1 OR company_id IS NULL OR date IS NULL) GROUP BY ds),
pl AS (SELECT ds, sum(n) AS n FROM payload GROUP BY ds),
checks AS (
    SELECT d.ds, 'non_empty' AS check_name, CASE WHEN coalesce(c.n, 0) > 0 THEN 0 ELSE 1 END AS n
    FROM days d LEFT JOIN counts c ON c.ds = d.ds
    UNION ALL
    SELECT d.ds, 'volume_drop',
           CASE WHEN coalesce(c.n, 0) * 100 < coalesce(p.n, 0) * 90 THEN 1 ELSE 0 END
    FROM days d LEFT JOIN counts c ON c.ds = d.ds LEFT JOIN counts p ON p.ds = d.ds - 1
    UNION ALL
    SELECT d.ds, 'payload_schema', coalesce(pl.n, 0) FROM days d LEFT JOIN pl ON pl.ds = d.ds
    UNION ALL
    SELECT d.ds, 'primary_key', coalesce(pk.n, 0) FROM days d LEFT JOIN pk ON pk.ds = d.ds)
SELECT ds, check_name, CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status,
       CAST(n AS BIGINT) AS n_findings
FROM checks
"""

COMPANY_ID_GAPS = """
WITH ids AS (
    SELECT company_id, 'crm' AS source FROM crm_daily UNION ALL SELECT company_id, 'usage' FROM usage_daily
    UNION ALL SELECT company_id, 'events' FROM fact_events),
counted AS (
    SELECT company_id, count(*) FILTER (WHERE source = 'crm') AS crm_rows,
           count(*) FILTER (WHERE source = 'usage') AS usage_rows,
           count(*) FILTER (WHERE source = 'events') AS event_rows,
           translate(trim(company_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM ids WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT g.company_id, g.crm_rows, g.usage_rows, g.event_rows,
       min(c.company_id) FILTER (WHERE g.crm_rows = 0) AS crm_match
FROM counted g LEFT JOIN counted c ON c.plain = g.plain AND c.crm_rows > 0
WHERE least(g.crm_rows, g.usage_rows, g.event_rows) = 0
GROUP BY g.company_id, g.crm_rows, g.usage_rows, g.event_rows
"""

EVENT_RHYTHM_BREAKS = f"""
WITH totals AS (SELECT * FROM ({DEDUPED_EVENT_TOTALS}) WHERE company_id IS NOT NULL AND date <= DATE '2025-03-31'),
days AS (
    SELECT company_id, CAST(unnest(generate_series(min(date), DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM totals GROUP BY company_id),
filled AS (SELECT company_id, date, coalesce(events, 0) AS events FROM days LEFT JOIN totals USING (company_id, date)),
judged AS (
    SELECT d.company_id, d.date, any_value(d.events) AS events, median(b.events) AS usual_events
    FROM filled d JOIN filled b ON b.company_id = d.company_id AND b.date BETWEEN d.date - 56 AND d.date - 7
         AND (d.date - b.date) % 7 = 0
    GROUP BY d.company_id, d.date HAVING count(*) >= 4)
SELECT company_id, date, CAST(events AS BIGINT) AS events, CAST(usual_events AS DOUBLE) AS usual_events,
       CASE WHEN events > 3 * usual_events THEN 'spike' ELSE 'drop' END AS kind
FROM judged WHERE usual_events > 0 AND (events > 3 * usual_events OR events * 3 < usual_events)
"""

USAGE_EVENT_MISMATCH_CAUSES = f"""
WITH landed AS (
    SELECT company_id, date, active_users, events, ds FROM usage_daily
    UNION ALL SELECT company_id, date, active_users, events, ds FROM ({USAGE_RECORDS})),
api AS (
    SELECT company_id, date, events FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id, date ORDER BY ds DESC NULLS LAST,
                                     active_users DESC NULLS LAST, events DESC NULLS LAST) AS rn
        FROM landed WHERE date IS NOT NULL) WHERE rn = 1),
totals AS (
    SELECT 'api' AS kind, * FROM api
    UNION ALL SELECT 'all', * FROM ({DAILY_EVENT_TOTALS})
    UNION ALL SELECT 'single', * FROM ({DEDUPED_EVENT_TOTALS})
    UNION ALL SELECT 'utc', * FROM ({UTC_DAILY_EVENT_TOTALS})),
wide AS (
    SELECT company_id, date,
        CAST(coalesce(sum(events) FILTER (WHERE kind = 'api'), 0) AS BIGINT) AS api_events,
        CAST(coalesce(sum(events) FILTER (WHERE kind = 'all'), 0) AS BIGINT) AS dashboard_events,
        CAST(coalesce(sum(events) FILTER (WHERE kind = 'single'), 0) AS BIGINT) AS single,
        CAST(coalesce(sum(events) FILTER (WHERE kind = 'utc'), 0) AS BIGINT) AS utc
    FROM totals WHERE company_id IS NOT NULL GROUP BY company_id, date)
SELECT company_id, date, api_events, dashboard_events, dashboard_events - single AS duplicate_events,
       single - utc AS local_date_events, utc - api_events AS unexplained_events
FROM wide WHERE dashboard_events <> api_events
"""
