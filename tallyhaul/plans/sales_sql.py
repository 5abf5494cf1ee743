"""SQL equivalents of the queries in `sales`."""

from tallyhaul.plans.accounts_sql import TIER_CHANGE_REPORT
from tallyhaul.plans.common_sql import STATUS_COLUMNS
from tallyhaul.plans.roster_sql import ASSIGN_SALES_REP
from tallyhaul.plans.volume_sql import COMPANY_ALERT_REPORT, build_alert_tests_sql

REP_ALERT_SCORECARD = f"""
    SELECT sales_rep, alert, count(*) AS companies,
           count(*) FILTER (status = 'Significantly More') AS growing,
           count(*) FILTER (status = 'Significantly Less') AS shrinking,
           count(*) FILTER (status IN ('Not Enough Data', 'No p-value')) AS untested,
           sum(t.recent_charge)::DOUBLE AS recent_charge,
           coalesce(sum(previous_charge - t.recent_charge) FILTER (status = 'Significantly Less'),
                    0)::DOUBLE AS lost_charge
    FROM ({build_alert_tests_sql()}) t JOIN ({ASSIGN_SALES_REP}) USING (company) GROUP BY sales_rep, alert
"""

REP_CALL_LIST = f"""
    SELECT sales_rep, (row_number() OVER by_size)::INT AS call_order, company, falling_alert_count,
           shipment_count, total_charge
    FROM (SELECT *, len(list_filter([{STATUS_COLUMNS}], lambda s: s = 'Significantly Less'))::INT
                    AS falling_alert_count
          FROM ({COMPANY_ALERT_REPORT}))
    WHERE volume_rank = 1 AND falling_alert_count > 0
    WINDOW by_size AS (PARTITION BY sales_rep ORDER BY total_charge DESC, company)
    QUALIFY call_order <= 10
"""

CALL_BRIEFING = f"""
    SELECT sales_rep, call_order, company, mode,
           count(bill_of_lading) FILTER (age > 365) AS previous_count,
           count(bill_of_lading) FILTER (age <= 365) AS recent_count,
           coalesce(sum(charge) FILTER (age > 365), 0)::DOUBLE AS previous_charge,
           coalesce(sum(charge) FILTER (age <= 365), 0)::DOUBLE AS recent_charge,
           max(date_generated) AS last_date
    FROM (SELECT *, DATE '2023-10-01' - date_generated::DATE AS age FROM shipments)
    JOIN ({REP_CALL_LIST}) USING (company)
    WHERE age BETWEEN 1 AND 730 GROUP BY sales_rep, call_order, company, mode
"""

DORMANT_COMPANIES = f"""
    WITH last_days AS (
        SELECT company, max(date_generated)::DATE AS last_date FROM shipments GROUP BY company)
    SELECT company, last_date, (DATE '2023-10-01' - last_date)::INT AS idle_days,
           count(bill_of_lading) AS final_year_count,
           coalesce(sum(charge), 0)::DOUBLE AS final_year_charge, sales_rep
    FROM shipments JOIN last_days USING (company) JOIN ({ASSIGN_SALES_REP}) USING (company)
    WHERE last_date < DATE '2023-08-31' AND date_generated::DATE >= last_date - 364
    GROUP BY company, last_date, sales_rep
"""

TIER_REVIEW_LIST = f"""
    SELECT company, report_month, flagged_tiers, margin_outliers, volume_rank, yoy_alert,
           coalesce(sales_rep, 'Unassigned') AS sales_rep
    FROM ({TIER_CHANGE_REPORT}) LEFT JOIN ({COMPANY_ALERT_REPORT}) USING (company)
"""
