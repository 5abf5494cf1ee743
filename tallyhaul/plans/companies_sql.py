"""SQL equivalents of the queries in `companies`."""

from tallyhaul.plans.common_sql import SHIPMENT_COLUMNS

DISTINCT_COMPANIES = "SELECT DISTINCT company FROM shipments WHERE company IS NOT NULL"

COMPANY_LIFESPAN = """
    SELECT company, min(date_generated) AS first_date, max(date_generated) AS last_date
    FROM shipments WHERE company IS NOT NULL GROUP BY company
"""

SHIPMENTS_WITH_LIFESPAN = f"""
    SELECT {SHIPMENT_COLUMNS}, first_date, last_date
    FROM shipments LEFT JOIN ({COMPANY_LIFESPAN}) USING (company)
"""

FIRST_SHIPMENTS = f"""
    SELECT {SHIPMENT_COLUMNS} FROM shipments
    WHERE company IS NOT NULL AND date_generated IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company
        ORDER BY date_generated, bill_of_lading NULLS FIRST, mode NULLS FIRST,
                 shipments.charge NULLS FIRST, week_num NULLS FIRST)
"""

COMPANY_SUMMARY = """
    SELECT company, count(bill_of_lading) AS shipment_count,
           coalesce(sum(charge), 0)::DOUBLE AS total_charge,
           min(date_generated) AS first_date, max(date_generated) AS last_date,
           first(mode ORDER BY date_generated NULLS LAST, mode)
               FILTER (mode IS NOT NULL) AS first_mode,
           last(week_num ORDER BY date_generated NULLS LAST, week_num)
               FILTER (week_num IS NOT NULL) AS last_week_num
    FROM shipments WHERE company IS NOT NULL GROUP BY company
"""

VOLUME_RANK = """
    SELECT company, count(bill_of_lading) AS shipment_count,
           quantile_cont(shipment_count::DOUBLE, 1 / 3) OVER () AS lower_cut,
           quantile_cont(shipment_count::DOUBLE, 2 / 3) OVER () AS upper_cut,
           CASE WHEN shipment_count >= round(upper_cut, 6) THEN 1
                WHEN shipment_count >= round(lower_cut, 6) THEN 2 ELSE 3 END AS volume_rank
    FROM shipments WHERE company IS NOT NULL GROUP BY company
"""

COMPANY_DRILLDOWN = f"""
    SELECT {SHIPMENT_COLUMNS} FROM shipments
    WHERE company = 'Quorvandel Home Supply'
      AND date_generated::DATE BETWEEN DATE '2023-07-03' AND DATE '2023-09-30'
"""

DAILY_ACTIVITY = """
    SELECT company, date_generated::DATE AS ship_date, count(bill_of_lading) AS shipment_count,
           coalesce(sum(charge), 0)::DOUBLE AS total_charge
    FROM shipments WHERE company IS NOT NULL AND date_generated IS NOT NULL GROUP BY ALL
"""

WEEKLY_COUNTS = """
    SELECT company, week_num, count(*) AS shipment_count FROM shipments
    WHERE year(date_generated) = 2023 AND company IS NOT NULL AND week_num IS NOT NULL GROUP BY ALL
"""

LATEST_WEEKS = f"""
    SELECT company, week_num,
           (rank() OVER (PARTITION BY company ORDER BY week_num DESC))::INT AS week_rank,
           shipment_count
    FROM ({WEEKLY_COUNTS}) QUALIFY week_rank <= 2
"""

ROLLING_VOLUME = f"""
    SELECT company, ship_date,
           coalesce(sum(shipment_count) OVER (days RANGE BETWEEN 29 PRECEDING AND CURRENT ROW),
                    0)::BIGINT AS recent_count,
           coalesce(sum(shipment_count) OVER (days RANGE BETWEEN 59 PRECEDING AND 30 PRECEDING),
                    0)::BIGINT AS previous_count,
           coalesce(sum(shipment_count) OVER (days RANGE BETWEEN 394 PRECEDING AND 365 PRECEDING),
                    0)::BIGINT AS year_ago_count
    FROM ({DAILY_ACTIVITY})
    WINDOW days AS (PARTITION BY company ORDER BY ship_date - DATE '2000-01-01')
"""

COHORT_RETENTION = """
    WITH active AS (
        SELECT DISTINCT company, date_trunc('month', date_generated)::DATE AS active_month
        FROM shipments WHERE company IS NOT NULL AND date_generated IS NOT NULL),
    cohorts AS (SELECT company, min(active_month) AS cohort_month FROM active GROUP BY company),
    sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
           cohort_size, count(*) AS active_companies, count(*) / cohort_size AS retention
    FROM active JOIN cohorts USING (company) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

OVERALL_TREND = f"""
    WITH daily AS ({DAILY_ACTIVITY}),
    scopes AS (
        SELECT company, 'overall' AS scope, min(ship_date) AS first_day FROM daily GROUP BY company
        UNION ALL
        SELECT company, '2023', greatest(min(ship_date), DATE '2023-01-01')
        FROM daily GROUP BY company),
    calendar AS (
        SELECT *, unnest(range(DATE '2023-10-01' - first_day))::INT AS x FROM scopes),
    series AS (
        SELECT c.company, scope, x, coalesce(shipment_count, 0) AS y
        FROM calendar c LEFT JOIN daily d ON d.company = c.company AND ship_date = first_day + x)
    SELECT company, scope, count(*) AS day_count, round(regr_slope(y, x), 8) + 0 AS slope,
           round(regr_intercept(y, x), 8) + 0 AS intercept,
           CASE WHEN min(y) < max(y) THEN round(regr_r2(y, x), 8) END AS r_squared
    FROM series GROUP BY company, scope HAVING count(*) >= 2
"""

VOLUME_CHANGE_POINTS = f"""
    WITH daily AS ({DAILY_ACTIVITY}),
    calendar AS (SELECT company, unnest(range(365)) AS x FROM daily GROUP BY company),
    series AS (
        SELECT c.company, x::INT + 1 AS k, coalesce(shipment_count, 0) AS y
        FROM calendar c
        LEFT JOIN daily d ON d.company = c.company AND ship_date = DATE '2022-10-01' + x::INT),
    splits AS (
        SELECT company, k, sum(y) OVER (whole ORDER BY k) AS early,
               sum(y) OVER whole - early AS late
        FROM series WINDOW whole AS (PARTITION BY company)
        QUALIFY min(y) OVER whole < max(y) OVER whole)
    SELECT company, DATE '2022-10-01' + k AS change_date,
           early / k AS mean_before, late / (365 - k) AS mean_after
    FROM splits WHERE k BETWEEN 14 AND 351
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company
        ORDER BY (early * early * (365 - k) + late * late * k) * 10000000000
                 // (k * (365 - k)) DESC, k)
"""
