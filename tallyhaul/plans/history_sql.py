"""SQL equivalents of the queries in `history`."""

from tallyhaul.plans.common import KEY_ACCOUNT
from tallyhaul.plans.common_sql import ALERT_SPECS, SHIPMENT_COLUMNS, over
from tallyhaul.plans.volume_sql import (
    ATTACH_ALERT_STATUS,
    VOLUME_ALERT_RESULTS,
    build_alert_tests_sql,
)

_MONTHLY_RUNS = (
    "SELECT TIMESTAMP '2022-10-01' + to_months(range::INT) AS as_of FROM range(13)"
)

ALERT_HISTORY_BACKFILL = f"""
    SELECT as_of::DATE AS run_date, company, alert, previous_count, recent_count, status
    FROM ({build_alert_tests_sql(_MONTHLY_RUNS, visible="ship_day < as_of")})
"""

ALERT_STATUS_SPELLS = f"""
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY company, alert ORDER BY run_date)
                  - row_number() OVER (PARTITION BY company, alert, status ORDER BY run_date)
                  AS island
        FROM ({ALERT_HISTORY_BACKFILL})),
    spells AS (
        SELECT company, alert, status, min(run_date) AS valid_from, count(*) AS runs
        FROM islands GROUP BY company, alert, status, island)
    SELECT company, alert, valid_from, lead(valid_from) OVER in_order AS valid_to, status,
           lag(status) OVER in_order AS previous_status, runs
    FROM spells WINDOW in_order AS (PARTITION BY company, alert ORDER BY valid_from)
"""

ALERT_STATUS_TRANSITIONS = f"""
    WITH history AS MATERIALIZED ({ALERT_HISTORY_BACKFILL})
    SELECT alert, a.status, b.status AS next_status, count(*) AS transitions,
           transitions / sum(transitions) OVER (PARTITION BY alert, a.status) AS share
    FROM history a JOIN history b USING (company, alert)
    WHERE b.run_date = a.run_date + INTERVAL 1 MONTH GROUP BY alert, a.status, b.status
"""

_ON_TIME_SHIPMENTS = "SELECT * FROM shipments WHERE loaded_at < TIMESTAMP '2023-10-01'"

LATE_ROW_RESTATEMENT = f"""
    SELECT company, alert, t.previous_count AS then_previous_count,
           t.recent_count AS then_recent_count, t.status AS then_status,
           n.previous_count AS now_previous_count, n.recent_count AS now_recent_count,
           n.status AS now_status, t.status IS NULL OR t.status <> n.status AS status_changed
    FROM ({VOLUME_ALERT_RESULTS}) n
    LEFT JOIN ({over(VOLUME_ALERT_RESULTS, shipments=_ON_TIME_SHIPMENTS)}) t USING (company, alert)
    WHERE status_changed OR t.previous_count <> n.previous_count OR t.recent_count <> n.recent_count
"""

UPSERT_LATEST_BILLS = f"""
    SELECT {SHIPMENT_COLUMNS}, loaded_at FROM shipments
    WHERE company IS NOT NULL AND bill_of_lading IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company, bill_of_lading
        ORDER BY loaded_at DESC, date_generated DESC NULLS LAST, shipments.charge DESC NULLS LAST,
                 mode DESC NULLS LAST, week_num DESC NULLS LAST)
"""

ALERT_BACKTEST = f"""
    WITH cases AS (
        SELECT *, (SELECT count(bill_of_lading) FROM shipments s WHERE s.company = h.company
                   AND date_generated::DATE - run_date BETWEEN 0 AND 89) AS next_count
        FROM ({ALERT_HISTORY_BACKFILL}) h JOIN {ALERT_SPECS} USING (alert)
        WHERE run_date <= DATE '2023-07-01')
    SELECT alert, status, count(*) AS cases, count(DISTINCT company) AS companies,
           count(*) FILTER (next_count * n > previous_count * 90) AS higher_after,
           count(*) FILTER (next_count * n < previous_count * 90) AS lower_after,
           count(*) FILTER (next_count = 0) AS stopped_after,
           CASE status WHEN 'Significantly More' THEN higher_after / count(*)
                       WHEN 'Significantly Less' THEN lower_after / count(*) END AS confirmed_share
    FROM cases GROUP BY alert, status
"""

BUCKETED_STATUS_FEED = ATTACH_ALERT_STATUS

ARCHIVED_COMPANY_CHECK = (
    f"SELECT * FROM ({VOLUME_ALERT_RESULTS}) WHERE company = '{KEY_ACCOUNT}'"
)

SHORT_TERM_CHECKS_FROM_HISTORY = f"""
    SELECT * FROM ({VOLUME_ALERT_RESULTS})
    WHERE alert IN ('Monthly Alert', 'Monthly YOY Alert', 'Three-Monthly Alert')
"""

YEAR_TO_DATE_COMPARISON = """
    SELECT company, count(bill_of_lading) FILTER (ship_year = 2022) AS previous_count,
           count(bill_of_lading) FILTER (ship_year = 2023) AS recent_count,
           coalesce(sum(charge) FILTER (ship_year = 2022), 0)::DOUBLE AS previous_charge,
           coalesce(sum(charge) FILTER (ship_year = 2023), 0)::DOUBLE AS recent_charge,
           CASE WHEN min(ship_year) = 2023 THEN 'new' WHEN max(ship_year) = 2022 THEN 'lost'
                ELSE 'kept' END AS presence
    FROM (SELECT *, year(date_generated) AS ship_year FROM shipments)
    WHERE company IS NOT NULL AND ship_year IN (2022, 2023) AND month(date_generated) <= 9
    GROUP BY company
"""
