"""SQL equivalents of the queries in `streams`, giving their results after all rows arrive."""

from tallyhaul.plans.common_sql import SHIPMENT_COLUMNS, over
from tallyhaul.plans.companies_sql import DAILY_ACTIVITY
from tallyhaul.plans.roster_sql import ASSIGN_SALES_REP
from tallyhaul.plans.volume_sql import ALERT_MONTHLY

STREAM_DAILY_ACTIVITY = over(
    DAILY_ACTIVITY,
    shipments="SELECT * FROM shipments WHERE loaded_at::DATE - date_generated::DATE <= 7",
)

STREAM_REP_WEEKLY_VOLUME = f"""
    SELECT coalesce(sales_rep, 'Unassigned') AS sales_rep,
           date_trunc('week', date_generated)::DATE AS week_start,
           count(bill_of_lading) AS shipment_count, coalesce(sum(charge), 0)::DOUBLE AS total_charge
    FROM shipments LEFT JOIN ({ASSIGN_SALES_REP}) USING (company)
    WHERE date_generated IS NOT NULL GROUP BY 1, 2
"""

STREAM_MONTHLY_ALERT = f"""
    SELECT company, previous_count, recent_count, t_stat, status FROM ({ALERT_MONTHLY})
"""

STREAM_SHIPPING_SPELLS = f"""
    WITH gaps AS (
        SELECT *, ship_date - lag(ship_date) OVER (PARTITION BY company ORDER BY ship_date) AS gap
        FROM ({DAILY_ACTIVITY})),
    spells AS (
        SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY company ORDER BY ship_date) AS spell
        FROM gaps)
    SELECT company, min(ship_date) AS spell_start, max(ship_date) AS spell_end,
           sum(shipment_count)::BIGINT AS shipment_count
    FROM spells GROUP BY company, spell
"""

STREAM_TIER_CHANGES = """
    SELECT company,
           CASE active_months WHEN 13 THEN 'New Tier 2 Status' ELSE 'New Tier 3 Status' END
               AS flagged_tiers,
           min(report_month) AS first_month, count(*) AS flagged_rows,
           min(margin) FILTER (NOT isnan(margin)) AS lowest_margin
    FROM accounts WHERE company IS NOT NULL AND active_months IN (13, 25) GROUP BY ALL
"""

STREAM_DISTINCT_SHIPMENTS = f"""
    SELECT {SHIPMENT_COLUMNS} FROM (SELECT DISTINCT * EXCLUDE (remarks, loaded_at) FROM shipments)
"""

STREAM_BILL_MATCHING = """
    SELECT s.company, s.bill_of_lading, s.date_generated::DATE AS ship_date,
           s.charge::DOUBLE AS shipment_charge, d.charge::DOUBLE AS detail_charge, cleaned_carrier,
           CASE WHEN NOT isnan(total_weight) THEN total_weight END AS total_weight
    FROM shipments s JOIN shipment_details d
        ON s.company = d.company AND s.bill_of_lading = d.bill_of_lading
       AND s.date_generated::DATE = d.date_generated::DATE
"""
