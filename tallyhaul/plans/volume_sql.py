"""SQL statements of the queries in `volume`."""

from tallyhaul.plans.common_sql import (
    ALERT_SPECS,
    SHIPMENT_COLUMNS,
    STATUS_COLUMNS,
    paired_t_sql,
    student_p_value_sql,
)
from tallyhaul.plans.companies_sql import (
    COMPANY_SUMMARY,
    DAILY_ACTIVITY,
    DISTINCT_COMPANIES,
    VOLUME_RANK,
)
from tallyhaul.plans.roster_sql import ASSIGN_SALES_REP


def build_alert_tests_sql(
    runs: str = "SELECT TIMESTAMP '2023-10-01' AS as_of",
    keys: str = "company",
    visible: str = "true",
    comparisons: str = "true",
) -> str:
    """The unrounded tests on a dense calendar, per run, key and alert.

    `visible` is a condition on the `ship_day`s that a run sees, and `comparisons` one on the
    comparisons.
    """
    return f"""
    WITH daily AS (
        SELECT struct_pack({keys}) AS id, date_generated::DATE::TIMESTAMP AS ship_day,
               count(bill_of_lading) AS bills, sum(charge) AS charge
        FROM shipments WHERE {keys.replace(", ", " || ")} IS NOT NULL GROUP BY ALL),
    lifespans AS (
        SELECT as_of, id, min(ship_day) AS first_day, max(ship_day) AS last_day
        FROM daily JOIN ({runs}) ON {visible} GROUP BY ALL),
    calendar AS (
        SELECT as_of, id, alert, n, lag, gated, as_of - to_days(n) AS recent_start,
               NOT gated OR coalesce(first_day <= recent_start - to_days(lag)
                                     AND last_day >= as_of - to_days(31), false) AS eligible,
               recent_start::DATE + to_days(unnest(range(n))::INT) AS recent_day
        FROM lifespans JOIN {ALERT_SPECS} ON {comparisons}),
    tests AS (
        SELECT as_of, c.id, alert, n, gated, eligible,
               coalesce(sum(p.bills), 0)::BIGINT AS previous_count,
               coalesce(sum(r.bills), 0)::BIGINT AS recent_count,
               coalesce(sum(p.charge), 0) AS previous_charge,
               coalesce(sum(r.charge), 0) AS recent_charge,
               CASE WHEN eligible
                    THEN {paired_t_sql("coalesce(p.bills, 0) - coalesce(r.bills, 0)")} END AS t_stat
        FROM (SELECT *, CASE WHEN recent_day >= recent_start THEN recent_day END AS seen_day
              FROM calendar) c
        LEFT JOIN daily r ON r.id = c.id AND r.ship_day = seen_day
        LEFT JOIN daily p ON p.id = c.id AND p.ship_day = seen_day - to_days(lag)
        GROUP BY as_of, c.id, alert, n, gated, eligible)
    SELECT unnest(id), * EXCLUDE (id),
           CASE WHEN p IS NULL AND gated AND eligible THEN 'No p-value'
                WHEN p IS NULL THEN 'Not Enough Data'
                WHEN p >= 0.01 THEN 'No Significant Difference'
                WHEN recent_count > previous_count THEN 'Significantly More'
                ELSE 'Significantly Less' END AS status
    FROM (SELECT *, {student_p_value_sql("t_stat", "n - 1")} AS p FROM tests)
    """


_TEST_RESULT_COLUMNS = "t_stat, round(p, 6) AS p_value, status"
_RESULT_COLUMNS = f"""
    previous_count, recent_count, previous_charge::DOUBLE AS previous_charge,
    recent_charge::DOUBLE AS recent_charge, {_TEST_RESULT_COLUMNS}
"""


def _build_single_alert_sql(label: str) -> str:
    condition = f"alert = '{label}'"
    return f"SELECT company, {_RESULT_COLUMNS} FROM ({build_alert_tests_sql(comparisons=condition)})"


VOLUME_ALERT_RESULTS = (
    f"SELECT company, alert, {_RESULT_COLUMNS} FROM ({build_alert_tests_sql()})"
)

PERIOD_TOTALS = (
    f"SELECT * EXCLUDE (t_stat, p_value, status) FROM ({VOLUME_ALERT_RESULTS})"
)

ALERT_RUN_AT_CLOCK_TIME = f"""
    SELECT company, alert, {_RESULT_COLUMNS}
    FROM ({build_alert_tests_sql("SELECT TIMESTAMP '2023-10-01 09:30:00' AS as_of")})
"""

ALERT_MONTHLY_YOY = _build_single_alert_sql("Monthly YOY Alert")
ALERT_YOY = _build_single_alert_sql("YOY Alert")
ALERT_SIX_MONTHLY = _build_single_alert_sql("Six-Monthly Alert")
ALERT_THREE_MONTHLY = _build_single_alert_sql("Three-Monthly Alert")
ALERT_MONTHLY = _build_single_alert_sql("Monthly Alert")

ALERT_MONTHLY_BY_MODE = f"""
    SELECT company, mode, previous_count, recent_count, {_TEST_RESULT_COLUMNS}
    FROM ({build_alert_tests_sql(keys="company, mode", comparisons="NOT gated")})
"""

HISTORY_ELIGIBILITY = f"""
    SELECT company, alert, first_date::DATE AS first_date, last_date::DATE AS last_date,
           coalesce(first_date::DATE <= DATE '2023-10-01' - n - lag
                    AND last_date::DATE >= DATE '2023-08-31', false) AS eligible
    FROM ({COMPANY_SUMMARY}) JOIN {ALERT_SPECS} ON gated
"""

_COMPANY_STATUSES = f"""
    SELECT company,
           any_value(status) FILTER (alert = 'Monthly Alert') AS monthly_alert,
           any_value(status) FILTER (alert = 'Monthly YOY Alert') AS monthly_yoy_alert,
           any_value(status) FILTER (alert = 'Three-Monthly Alert') AS three_monthly_alert,
           any_value(status) FILTER (alert = 'Six-Monthly Alert') AS six_monthly_alert,
           any_value(status) FILTER (alert = 'YOY Alert') AS yoy_alert
    FROM ({VOLUME_ALERT_RESULTS}) GROUP BY company
"""

COMPANY_ALERT_REPORT = f"""
    SELECT company, shipment_count, last_date AS date_generated, first_date, last_date,
           total_charge, first_mode, last_week_num, {STATUS_COLUMNS}, volume_rank, sales_rep
    FROM ({COMPANY_SUMMARY})
    JOIN ({VOLUME_RANK}) USING (company, shipment_count)
    JOIN ({_COMPANY_STATUSES}) USING (company)
    JOIN ({ASSIGN_SALES_REP}) USING (company)
"""

ATTACH_ALERT_STATUS = f"""
    SELECT {SHIPMENT_COLUMNS}, first_date, last_date, {STATUS_COLUMNS}
    FROM shipments
    LEFT JOIN ({COMPANY_SUMMARY}) USING (company)
    LEFT JOIN ({_COMPANY_STATUSES}) USING (company)
"""

_WINDOWS = f"""
    SELECT alert, DATE '2023-10-01' - n AS recent_start, DATE '2023-09-30' AS recent_end,
           recent_start - lag AS previous_start, recent_end - lag AS previous_end
    FROM {ALERT_SPECS}
"""

DATE_INTERVALS_REPORT = f"""
    SELECT *,
           (SELECT count(*) FROM shipments
            WHERE date_generated::DATE BETWEEN recent_start AND recent_end) AS recent_rows,
           (SELECT count(*) FROM shipments
            WHERE date_generated::DATE BETWEEN previous_start AND previous_end) AS previous_rows
    FROM ({_WINDOWS})
"""

_PERIODS_CTE = f"""
    periods(alert, period, first_day, last_day) AS (
        SELECT alert, 'recent', recent_start, recent_end FROM ({_WINDOWS})
        UNION ALL
        SELECT alert, 'previous', previous_start, previous_end FROM ({_WINDOWS}))
"""

PERIOD_CALENDAR = f"""
    WITH {_PERIODS_CTE},
    calendar AS (SELECT *, unnest(range(last_day - first_day + 1))::INT AS day_index FROM periods)
    SELECT alert, period, day_index, first_day + day_index AS ship_date,
           count(date_generated) AS shipment_rows
    FROM calendar LEFT JOIN shipments ON date_generated::DATE = first_day + day_index GROUP BY ALL
"""

EXPORT_PERIOD_EXTRACTS = f"""
    WITH {_PERIODS_CTE}
    SELECT alert, period, {SHIPMENT_COLUMNS}, first_date, last_date,
           NULL::VARCHAR AS overall_trend, {STATUS_COLUMNS}
    FROM ({ATTACH_ALERT_STATUS}) JOIN periods ON date_generated::DATE BETWEEN first_day AND last_day
"""

FILL_CALENDAR_GAPS = f"""
    WITH calendar AS (SELECT company, unnest(range(180))::INT AS k FROM ({DISTINCT_COMPANIES}))
    SELECT company, ship_date, CASE WHEN k < 90 THEN 'previous' ELSE 'recent' END AS period,
           k % 90 AS day_index, coalesce(shipment_count, 0) AS shipment_count,
           coalesce(total_charge, 0) AS total_charge
    FROM (SELECT *, DATE '2023-04-04' + k AS ship_date FROM calendar)
    LEFT JOIN ({DAILY_ACTIVITY}) USING (company, ship_date)
"""

PAIR_PERIODS = f"""
    WITH daily AS ({DAILY_ACTIVITY}),
    calendar AS (SELECT company, unnest(range(30))::INT AS day_index FROM ({DISTINCT_COMPANIES}))
    SELECT c.*, coalesce(p.shipment_count, 0) AS previous_count,
           coalesce(r.shipment_count, 0) AS recent_count,
           previous_count - recent_count AS difference
    FROM (SELECT *, DATE '2022-09-01' + day_index AS previous_date,
                 DATE '2023-09-01' + day_index AS recent_date FROM calendar) c
    LEFT JOIN daily p ON p.company = c.company AND p.ship_date = previous_date
    LEFT JOIN daily r ON r.company = c.company AND r.ship_date = recent_date
"""
