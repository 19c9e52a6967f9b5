"""Reference SQL (DuckDB dialect) for the jobs in :mod:`churnwise.plans.activity`.

Each constant states, over views named after the stored tables, the result of
the job with its default parameters.  The calendar sums are written as
correlated date-range subqueries rather than windows, so they check the window
rewrite independently.  Tests compare each job with its constant.
"""

LATEST_SNAPSHOT_CTE = """
latest AS (
    SELECT company_id, name, country, industry_tag, last_contact_at, load_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY company_id
            ORDER BY load_date DESC NULLS LAST, last_contact_at DESC NULLS LAST, name DESC NULLS LAST,
                     country DESC NULLS LAST, industry_tag DESC NULLS LAST) AS rn
        FROM crm_daily WHERE company_id IS NOT NULL)
    WHERE rn = 1)
"""

CALENDAR_SUM_CTE = """
summed AS (
    SELECT u.*,
        (SELECT sum(v.active_users) FROM usage_daily v
         WHERE v.company_id = u.company_id AND v.date BETWEEN u.date - 6 AND u.date) AS s7
    FROM usage_daily u)
"""

LOADED_AT = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

COMPANY_DAILY_ACTIVITY = f"""
WITH {LATEST_SNAPSHOT_CTE}, {CALENDAR_SUM_CTE}
SELECT s.date AS activity_date, s.company_id, l.name AS company_name, l.country, l.industry_tag,
       l.last_contact_at, s.active_users, s.events, CAST(s.s7 AS BIGINT) AS active_users_7d,
       coalesce(s.s7 = 0, false) AS is_churn_risk, {LOADED_AT} AS record_loaded_at
FROM summed s LEFT JOIN latest l ON s.company_id = l.company_id
"""

COMPANY_DAILY_ACTIVITY_ALL_SNAPSHOTS = f"""
WITH {CALENDAR_SUM_CTE}
SELECT s.date AS activity_date, s.company_id, c.name AS company_name, c.country, c.industry_tag,
       c.last_contact_at, s.active_users, s.events, CAST(s.s7 AS BIGINT) AS active_users_7d,
       coalesce(s.s7 = 0, false) AS is_churn_risk, {LOADED_AT} AS record_loaded_at
FROM summed s LEFT JOIN crm_daily c ON s.company_id = c.company_id
"""

ROW_WINDOW = """(PARTITION BY company_id ORDER BY date ASC NULLS FIRST, active_users ASC NULLS FIRST,
                 events ASC NULLS FIRST ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"""


def _row_profile(flag: str) -> str:
    return f"""
WITH {LATEST_SNAPSHOT_CTE},
rowed AS (
    SELECT company_id, date, active_users, events,
        sum(active_users) OVER {ROW_WINDOW.format(n=6)} AS s7,
        max(CASE WHEN active_users > 0 THEN date END) OVER {ROW_WINDOW.format(n=7)} AS last8,
        sum(CASE WHEN active_users > 0 THEN 1 END) OVER {ROW_WINDOW.format(n=6)} AS n7
    FROM usage_daily)
SELECT r.date AS activity_date, r.company_id, l.name AS company_name, l.country, l.industry_tag,
       l.last_contact_at, r.active_users, r.events, CAST(r.s7 AS BIGINT) AS active_users_7d,
       {flag} AS is_churn_risk, {LOADED_AT} AS record_loaded_at
FROM rowed r LEFT JOIN latest l ON r.company_id = l.company_id
"""


COMPANY_DAILY_ACTIVITY_ROWS8 = _row_profile("coalesce(r.active_users = 0 AND r.last8 IS NULL, false)")
COMPANY_DAILY_ACTIVITY_ROWS7 = _row_profile("coalesce(r.active_users = 0 AND coalesce(r.n7, 0) = 0, false)")
COMPANY_DAILY_ACTIVITY_ROWS7_AS_WRITTEN = _row_profile("coalesce(r.active_users = 0 AND r.n7 = 0, false)")

ACTIVITY_FOR_DATES = f"""
SELECT * FROM ({COMPANY_DAILY_ACTIVITY})
WHERE activity_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-17'
"""

IDLE_DAYS_TABLE = """
WITH keyed AS (SELECT * FROM usage_daily WHERE company_id IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT company_id, min(date) AS first FROM keyed GROUP BY company_id
           HAVING min(date) <= DATE '{end}'),
grid AS (SELECT company_id, first, CAST(d AS DATE) AS date
         FROM firsts, unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '{end}',
                                             INTERVAL 1 DAY)) AS t(d)),
marked AS (
    SELECT g.company_id, g.date, g.first,
        (SELECT max(k.date) FROM keyed k WHERE k.company_id = g.company_id AND k.date <= g.date
           AND k.active_users > 0) AS last_active_date
    FROM grid g)
SELECT company_id, date, last_active_date,
       CAST(date - coalesce(last_active_date, first - 1) AS INTEGER) AS idle_days,
       date - coalesce(last_active_date, first - 1) >= 7 AS is_churn_risk
FROM marked
"""

CHURN_INACTIVE_DAYS = IDLE_DAYS_TABLE.format(end="2025-03-17")

CHURN_RISK_COMPANIES = f"""
WITH {LATEST_SNAPSHOT_CTE}, idle AS ({CHURN_INACTIVE_DAYS})
SELECT i.company_id, l.name AS company_name, l.country, l.industry_tag, i.last_active_date,
       i.idle_days, i.is_churn_risk
FROM idle i LEFT JOIN latest l ON i.company_id = l.company_id
WHERE i.date = DATE '2025-03-17'
"""

CHURN_RISK_RUNS = f"""
WITH act AS ({COMPANY_DAILY_ACTIVITY}),
flagged AS (
    SELECT DISTINCT company_id, activity_date AS d FROM act
    WHERE is_churn_risk AND company_id IS NOT NULL AND activity_date IS NOT NULL),
starts AS (
    SELECT company_id, d FROM flagged f
    WHERE NOT EXISTS (SELECT 1 FROM flagged g WHERE g.company_id = f.company_id AND g.d = f.d - 1)),
ends AS (
    SELECT company_id, d FROM flagged f
    WHERE NOT EXISTS (SELECT 1 FROM flagged g WHERE g.company_id = f.company_id AND g.d = f.d + 1)),
runs AS (
    SELECT s.company_id, s.d AS run_start,
           (SELECT min(e.d) FROM ends e WHERE e.company_id = s.company_id AND e.d >= s.d) AS run_end
    FROM starts s)
SELECT company_id, run_start, run_end, CAST(run_end - run_start + 1 AS BIGINT) AS days FROM runs
"""

CHURN_PROFILE_COMPARISON = f"""
WITH flags AS (
    SELECT u.company_id, u.date AS activity_date, u.active_users, u.events,
        coalesce((SELECT sum(v.active_users) FROM usage_daily v
                  WHERE v.company_id = u.company_id AND v.date BETWEEN u.date - 6 AND u.date) = 0,
                 false) AS calendar_flag,
        coalesce(u.active_users = 0
                 AND max(CASE WHEN u.active_users > 0 THEN u.date END)
                     OVER {ROW_WINDOW.format(n=7)} IS NULL, false) AS rows8_flag,
        coalesce(u.active_users = 0
                 AND coalesce(sum(CASE WHEN u.active_users > 0 THEN 1 END)
                              OVER {ROW_WINDOW.format(n=6)}, 0) = 0, false) AS rows7_flag
    FROM usage_daily u)
SELECT * FROM flags
WHERE NOT (calendar_flag = rows8_flag AND rows8_flag = rows7_flag)
"""

ACTIVITY_DATES_TO_REFRESH = """
SELECT DISTINCT company_id, CAST(date + CAST(k AS INTEGER) AS DATE) AS activity_date
FROM usage_daily, range(7) AS t(k)
WHERE ds BETWEEN DATE '2025-03-01' AND DATE '2025-03-17'
  AND company_id IS NOT NULL AND date IS NOT NULL
"""

CRM_PROJECTION = """
SELECT company_id, name AS company_name, country, industry_tag, last_contact_at, load_date AS crm_date
FROM crm_daily
"""

USAGE_PROJECTION = """
SELECT company_id, date AS activity_date, active_users, events FROM usage_daily
"""

USAGE_LATEST_CTE = """
latest_usage AS (
    SELECT company_id, date, active_users, events, ds
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY company_id, date
            ORDER BY ds DESC NULLS LAST, active_users DESC NULLS LAST, events DESC NULLS LAST) AS rn
        FROM usage_daily WHERE company_id IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1)
"""

USAGE_LATEST_PER_DAY = f"WITH {USAGE_LATEST_CTE} SELECT * FROM latest_usage"

USAGE_LATE_CORRECTIONS = """
WITH landings AS (
    SELECT company_id, date, ds, active_users, events FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id, date, ds
            ORDER BY active_users DESC NULLS LAST, events DESC NULLS LAST) AS rn
        FROM usage_daily WHERE company_id IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1),
paired AS (
    SELECT l.*, (SELECT max(p.ds) FROM landings p
                 WHERE p.company_id = l.company_id AND p.date = l.date AND p.ds < l.ds) AS prev_ds
    FROM landings l)
SELECT c.company_id, c.date, c.prev_ds, c.ds, p.active_users AS prev_active_users, c.active_users,
       p.events AS prev_events, c.events
FROM paired c JOIN landings p ON p.company_id = c.company_id AND p.date = c.date AND p.ds = c.prev_ds
WHERE c.active_users IS DISTINCT FROM p.active_users OR c.events IS DISTINCT FROM p.events
"""

COMPANY_LATEST_SNAPSHOT = f"""
WITH {LATEST_SNAPSHOT_CTE}
SELECT company_id, name AS company_name, country, industry_tag, last_contact_at, load_date FROM latest
"""

CRM_SNAPSHOT_DEDUP = """
SELECT company_id, name, country, industry_tag, last_contact_at, load_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_id, load_date
        ORDER BY last_contact_at DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
                 industry_tag DESC NULLS LAST) AS rn
    FROM crm_daily WHERE company_id IS NOT NULL)
WHERE rn = 1
"""

_DAU_MEASURES = """
    CAST(sum(u.active_users) AS BIGINT) AS active_users, CAST(sum(u.events) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE u.active_users > 0) AS BIGINT) AS active_companies,
    CAST(count(*) AS BIGINT) AS companies"""

DAILY_ACTIVE_USERS = f"""
WITH {USAGE_LATEST_CTE}
SELECT u.date, {_DAU_MEASURES}
FROM latest_usage u GROUP BY u.date
"""


def _dau_by(attr: str) -> str:
    return f"""
WITH {USAGE_LATEST_CTE}, {LATEST_SNAPSHOT_CTE}
SELECT u.date, l.{attr}, {_DAU_MEASURES}
FROM latest_usage u LEFT JOIN latest l ON u.company_id = l.company_id
GROUP BY u.date, l.{attr}
"""


DAILY_ACTIVE_USERS_BY_COUNTRY = _dau_by("country")
DAILY_ACTIVE_USERS_BY_INDUSTRY = _dau_by("industry_tag")


def _trend(period: str, previous: str) -> str:
    return f"""
WITH {USAGE_LATEST_CTE},
per AS (
    SELECT company_id, {period} AS period_start,
        CAST(sum(active_users) AS BIGINT) AS user_days, CAST(sum(events) AS BIGINT) AS events,
        CAST(count(*) FILTER (WHERE active_users > 0) AS BIGINT) AS active_days
    FROM latest_usage GROUP BY ALL)
SELECT p.company_id, p.period_start, p.user_days, p.events, p.active_days,
       q.user_days AS prev_user_days, q.events AS prev_events,
       p.user_days - q.user_days AS user_days_change
FROM per p LEFT JOIN per q ON q.company_id = p.company_id AND q.period_start = {previous}
"""


WEEKLY_ACTIVITY_TREND = _trend("CAST(date_trunc('week', date) AS DATE)", "CAST(p.period_start - 7 AS DATE)")
MONTHLY_ACTIVITY_TREND = _trend("CAST(date_trunc('month', date) AS DATE)",
                                "CAST(p.period_start - INTERVAL 1 MONTH AS DATE)")

COMPANY_HISTORY = f"""
WITH loads AS ({CRM_SNAPSHOT_DEDUP}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY load_date)
              - row_number() OVER (PARTITION BY company_id, name, country, industry_tag ORDER BY load_date) AS run
    FROM loads),
periods AS (
    SELECT company_id, name AS company_name, country, industry_tag, min(load_date) AS valid_from,
           count(*) AS loads
    FROM numbered GROUP BY company_id, name, country, industry_tag, run)
SELECT company_id, company_name, country, industry_tag, valid_from,
       lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from) AS valid_to, loads
FROM periods
"""

CHURN_BY_INDUSTRY = f"""
WITH {LATEST_SNAPSHOT_CTE}, idle AS ({CHURN_INACTIVE_DAYS}),
changes AS (
    SELECT i.date, l.industry_tag, i.is_churn_risk AS risk, coalesce(p.is_churn_risk, false) AS before
    FROM idle i LEFT JOIN idle p ON p.company_id = i.company_id AND p.date = i.date - 1
    LEFT JOIN latest l ON l.company_id = i.company_id)
SELECT date, industry_tag, count(*) AS companies, count(*) FILTER (WHERE risk) AS at_risk,
       count(*) FILTER (WHERE risk AND NOT before) AS newly_at_risk,
       count(*) FILTER (WHERE before AND NOT risk) AS recovered
FROM changes GROUP BY date, industry_tag
"""

COMPANY_ACTIVITY_AS_OF = f"""
WITH latest AS ({USAGE_LATEST_PER_DAY})
SELECT u.date AS activity_date, u.company_id, s.name AS company_name, s.country, s.industry_tag, s.last_contact_at,
       s.load_date AS crm_date, u.active_users, u.events, CAST(r.s7 AS BIGINT) AS active_users_7d,
       coalesce(r.s7 = 0, false) AS is_churn_risk, {LOADED_AT} AS record_loaded_at
FROM latest u
LEFT JOIN LATERAL (
    SELECT * FROM crm_daily c WHERE c.company_id = u.company_id AND c.load_date <= u.date
    ORDER BY load_date DESC, last_contact_at DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST,
             industry_tag DESC NULLS LAST LIMIT 1) s ON true
LEFT JOIN LATERAL (
    SELECT sum(v.active_users) AS s7 FROM latest v
    WHERE v.company_id = u.company_id AND v.date BETWEEN u.date - 6 AND u.date) r ON true
"""

# Exact counts; the job's may differ by 5 %.
ACTIVE_COMPANIES_ANY_PERIOD = f"""
WITH active AS (SELECT company_id, date FROM ({USAGE_LATEST_PER_DAY}) WHERE active_users > 0),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-10-01', DATE '2025-03-18', INTERVAL 1 DAY) t(d))
SELECT d.date, CAST(count(DISTINCT CASE WHEN a.date > d.date - 7 THEN company_id END) AS DOUBLE) AS active_7d,
       CAST(count(DISTINCT CASE WHEN a.date > d.date - 28 THEN company_id END) AS DOUBLE) AS active_28d,
       CAST(count(DISTINCT company_id) AS DOUBLE) AS active_91d
FROM days d LEFT JOIN active a ON a.date <= d.date AND a.date > d.date - 91
GROUP BY d.date
"""

COMPANY_RETENTION = f"""
WITH active AS (SELECT company_id, date_trunc('month', date) AS month, active_users FROM ({USAGE_LATEST_PER_DAY})
                WHERE active_users > 0 AND date <= DATE '2025-03-17'),
firsts AS (SELECT company_id, min(month) AS cohort_month FROM active GROUP BY company_id),
grid AS (SELECT DISTINCT cohort_month, CAST(m AS DATE) AS month FROM firsts,
         unnest(generate_series(CAST(cohort_month AS TIMESTAMP), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS t(m)),
rows AS (
    SELECT g.*, (SELECT count(*) FROM firsts f WHERE f.cohort_month = g.cohort_month) AS companies,
        (SELECT count(DISTINCT a.company_id) FROM active a JOIN firsts f USING (company_id)
         WHERE f.cohort_month = g.cohort_month AND a.month = g.month) AS active_companies,
        (SELECT coalesce(sum(a.active_users), 0) FROM active a JOIN firsts f USING (company_id)
         WHERE f.cohort_month = g.cohort_month AND a.month = g.month) AS user_days
    FROM grid g)
SELECT CAST(cohort_month AS DATE) AS cohort_month, month, companies, active_companies, CAST(user_days AS BIGINT) AS user_days,
       active_companies / companies AS retained
FROM rows
"""

CHURN_CONTACT_OUTCOMES = f"""
WITH risk AS (SELECT company_id, date FROM ({CHURN_INACTIVE_DAYS}) WHERE is_churn_risk),
numbered AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY company_id ORDER BY date) AS INTEGER) AS run FROM risk),
periods AS (SELECT company_id, min(date) AS risk_from, max(date) AS risk_to FROM numbered GROUP BY company_id, run),
contacts AS (SELECT DISTINCT company_id, last_contact_at FROM crm_daily WHERE CAST(last_contact_at AS DATE) <= load_date),
joined AS (
    SELECT p.company_id, risk_from, risk_to, CASE WHEN risk_to < DATE '2025-03-17' THEN risk_to + 1 END AS returned_on,
           count(last_contact_at) AS contacts, min(last_contact_at) AS first_contact_at
    FROM periods p LEFT JOIN contacts c
      ON c.company_id = p.company_id AND CAST(last_contact_at AS DATE) BETWEEN risk_from AND risk_to
    GROUP BY ALL)
SELECT *, CAST(returned_on - CAST(first_contact_at AS DATE) AS INTEGER) AS days_to_return FROM joined
"""
