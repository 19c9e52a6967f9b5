"""Reference SQL (DuckDB dialect) for the jobs in :mod:`churnwise.plans.events`.

The New York to UTC conversion is written out from the US daylight-saving rule
(second Sunday of March to first Sunday of November), so it checks the Spark
time-zone conversion independently: a wall-clock time in the skipped spring
hour takes the standard offset, one in the repeated autumn hour the daylight
offset.
"""

from churnwise.plans.activity_sql import LATEST_SNAPSHOT_CTE

DAILY_EVENT_TOTALS = """
SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events FROM fact_events GROUP BY ALL
"""

DISTINCT_EVENT_TOTALS = """
SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events
FROM (SELECT DISTINCT company_id, date, event_id, events FROM fact_events) GROUP BY ALL
"""

DEDUPE_EVENTS = """
SELECT event_id, company_id, date, event_timestamp, events, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_id, date, event_id
        ORDER BY events DESC NULLS LAST, ingested_at DESC, event_timestamp DESC) AS rn
    FROM fact_events)
WHERE rn = 1
"""

DEDUPED_EVENT_TOTALS = """
SELECT company_id, date, CAST(sum(events) AS BIGINT) AS events
FROM (SELECT company_id, date, event_id, max(events) AS events FROM fact_events GROUP BY ALL)
GROUP BY ALL
"""

# Wall-clock New York time -> UTC instant, by the US rule in force since 2007.
NEW_YORK_TO_UTC = """
CAST(({ts}) + CASE
    WHEN ({ts}) >= make_timestamp(year({ts}), 3, 1, 3, 0, 0)
                   + to_days(CAST((7 - isodow(make_date(year({ts}), 3, 1))) % 7 + 7 AS INTEGER))
     AND ({ts}) < make_timestamp(year({ts}), 11, 1, 2, 0, 0)
                  + to_days(CAST((7 - isodow(make_date(year({ts}), 11, 1))) % 7 AS INTEGER))
    THEN INTERVAL 4 HOUR ELSE INTERVAL 5 HOUR END AS TIMESTAMP)
"""


def new_york_to_utc(ts: str) -> str:
    return NEW_YORK_TO_UTC.format(ts=ts)


UTC_DAILY_EVENT_TOTALS = f"""
WITH kept AS ({DEDUPE_EVENTS})
SELECT company_id, CAST({new_york_to_utc('event_timestamp')} AS DATE) AS utc_date,
       CAST(sum(events) AS BIGINT) AS events
FROM kept GROUP BY ALL
"""

EVENTS_FOR_RUN_DATE = """
SELECT * FROM fact_events WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-01'
"""

EVENTS_UTC_DATE = f"""
SELECT event_id, company_id, date, event_timestamp, events,
       timezone('UTC', {new_york_to_utc('event_timestamp')}) AS event_utc,
       CAST({new_york_to_utc('event_timestamp')} AS DATE) AS utc_date
FROM fact_events
"""

EVENTS_WITH_COMPANY = f"""
WITH {LATEST_SNAPSHOT_CTE}
SELECT f.*, l.name AS company_name, l.country, l.industry_tag
FROM fact_events f LEFT JOIN latest l ON f.company_id = l.company_id
"""

INDUSTRY_DAILY_EVENTS = f"""
WITH {LATEST_SNAPSHOT_CTE},
kept AS (SELECT company_id, date, event_id, max(events) AS events FROM fact_events
         WHERE company_id IS NOT NULL GROUP BY ALL)
SELECT k.date, l.industry_tag, CAST(coalesce(sum(k.events), 0) AS BIGINT) AS events_total,
       CAST(count(DISTINCT k.company_id) AS BIGINT) AS companies
FROM kept k LEFT JOIN latest l ON k.company_id = l.company_id
GROUP BY k.date, l.industry_tag
"""

EVENTS_TOUCHED_DATES = """
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date < CAST(timezone('UTC', ingested_at) AS DATE) - 1) AS BIGINT)
           AS late_rows
FROM fact_events
WHERE ingested_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY date
"""

LATE_EVENT_EFFECT = """
WITH facts AS (
    SELECT *, ingested_at < timezone('UTC', CAST(date + 2 AS TIMESTAMP)) AS in_time FROM fact_events),
final AS (
    SELECT company_id, date, sum(events) AS total
    FROM (SELECT company_id, date, event_id, max(events) AS events FROM facts GROUP BY ALL) GROUP BY ALL),
at_run AS (
    SELECT company_id, date, sum(events) AS total
    FROM (SELECT company_id, date, event_id, max(events) AS events FROM facts WHERE in_time GROUP BY ALL)
    GROUP BY ALL),
late AS (SELECT date, count(*) FILTER (WHERE NOT in_time) AS late_rows FROM facts GROUP BY date)
SELECT f.date, CAST(coalesce(sum(r.total), 0) AS BIGINT) AS events_at_run,
       CAST(coalesce(sum(f.total), 0) AS BIGINT) AS events_final, any_value(l.late_rows) AS late_rows,
       count(*) FILTER (WHERE f.total IS DISTINCT FROM r.total) AS companies_changed
FROM final f LEFT JOIN at_run r ON r.date = f.date AND r.company_id IS NOT DISTINCT FROM f.company_id
JOIN late l ON l.date = f.date
GROUP BY f.date
"""
