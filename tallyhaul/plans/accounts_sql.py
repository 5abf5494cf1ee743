"""Reference SQL for the queries in `accounts`."""

from tallyhaul.plans.common_sql import TIER_CASE_EXPR

_VALID_MARGINS = "SELECT * FROM accounts WHERE NOT isnan(margin)"

_Q1 = "quantile_cont(margin, 0.25::DOUBLE)"
_Q3 = "quantile_cont(margin, 0.75::DOUBLE)"
_FENCES = f"""
    {_Q1} - 1.5 * ({_Q3} - {_Q1}) AS lower_fence, {_Q3} + 1.5 * ({_Q3} - {_Q1}) AS upper_fence
"""
_TABLE_FENCES = f"SELECT {_FENCES} FROM ({_VALID_MARGINS})"
_IS_OUTLIER = "NOT isnan(margin) AND (margin < lower_fence OR margin > upper_fence)"

_LABELLED_ACCOUNTS = f"""
    SELECT * REPLACE (CASE WHEN NOT isnan(active_months) THEN active_months END AS active_months,
                      CASE WHEN NOT isnan(margin) THEN margin END AS margin),
           {TIER_CASE_EXPR} AS tier_status,
           CASE active_months WHEN 13 THEN 'New Tier 2 Status' WHEN 25 THEN 'New Tier 3 Status'
                ELSE 'No Status Change' END AS flagged_tiers,
           CASE WHEN lower_fence IS NOT NULL THEN margin END AS margin_outliers
    FROM accounts LEFT JOIN ({_TABLE_FENCES}) ON {_IS_OUTLIER}
"""

TIER_CHANGE_REPORT = f"""
    SELECT * EXCLUDE (lower_fence, upper_fence) FROM ({_LABELLED_ACCOUNTS}) WHERE active_months IN (13, 25)
"""

ACCOUNT_TIER_LABELS = f"""
    SELECT company, report_month, active_months, margin, tier_status, flagged_tiers, margin_outliers
    FROM ({_LABELLED_ACCOUNTS})
"""

TIER_CROSSINGS = """
    WITH readings AS (
        SELECT company, report_month, max(active_months) AS reading, list(active_months) AS seen,
               lag(report_month) OVER in_order AS previous_month,
               lag(reading) OVER in_order AS previous_reading
        FROM accounts
        WHERE company IS NOT NULL AND report_month IS NOT NULL AND NOT isnan(active_months)
        GROUP BY company, report_month
        WINDOW in_order AS (PARTITION BY company ORDER BY report_month))
    SELECT company, report_month, threshold, previous_month, previous_reading, reading,
           NOT list_contains(seen, threshold) AS missed
    FROM readings JOIN (VALUES (13), (25)) AS entries(threshold)
        ON previous_reading < threshold AND reading >= threshold
"""

CHARGE_BY_TENURE_TIER = f"""
    WITH readings AS (
        SELECT company, report_month, max(active_months) AS active_months FROM accounts
        WHERE company IS NOT NULL AND report_month IS NOT NULL AND NOT isnan(accounts.active_months)
        GROUP BY ALL)
    SELECT date_trunc('month', date_generated)::DATE AS ship_month, {TIER_CASE_EXPR} AS tier_status,
           count(DISTINCT s.company) AS companies, count(bill_of_lading) AS shipment_count,
           coalesce(sum(charge), 0)::DOUBLE AS total_charge
    FROM shipments s
    ASOF LEFT JOIN readings r ON s.company = r.company AND date_generated::DATE >= report_month
    WHERE date_generated IS NOT NULL GROUP BY 1, 2
"""

MARGIN_QUANTILES = f"""
    SELECT unnest(['0', '1/4', '1/3', '2/3', '3/4', '1']) AS probability,
           unnest(quantile_cont(margin, [0, 1 / 4, 1 / 3, 2 / 3, 3 / 4, 1])) AS margin,
           count(*) AS value_count
    FROM ({_VALID_MARGINS})
"""

MARGIN_OUTLIERS = f"""
    SELECT company, report_month, margin,
           CASE WHEN margin < lower_fence THEN 'low' ELSE 'high' END AS side
    FROM accounts JOIN ({_TABLE_FENCES}) ON {_IS_OUTLIER}
"""

OUTLIER_SUMMARY = f"""
    SELECT lower_fence, upper_fence, count(margin) AS outlier_count, max(margin) AS max_outlier,
           min(margin) AS min_outlier
    FROM ({_TABLE_FENCES}) LEFT JOIN accounts ON {_IS_OUTLIER} GROUP BY ALL
"""

MARGIN_OUTLIERS_BY_TIER = f"""
    WITH tiered AS (SELECT *, {TIER_CASE_EXPR} AS tier_status FROM ({_VALID_MARGINS}))
    SELECT company, report_month, tier_status, margin, lower_fence, upper_fence
    FROM tiered
    JOIN (SELECT report_month, tier_status, {_FENCES} FROM tiered GROUP BY ALL)
        USING (report_month, tier_status)
    WHERE {_IS_OUTLIER}
"""

REPEATED_OUTLIER_TRIMMING = f"""
    WITH RECURSIVE steps(round_no, held, lower_fence, upper_fence) AS (
        SELECT 1, list(margin), {_FENCES} FROM ({_VALID_MARGINS}) HAVING count(*) > 0
        UNION ALL
        SELECT round_no + 1, list(margin), {_FENCES}
        FROM (SELECT * EXCLUDE (held), len(held) AS size, unnest(held) AS margin FROM steps) AS step
        WHERE margin BETWEEN step.lower_fence AND step.upper_fence
        GROUP BY round_no, size HAVING count(*) < size)
    SELECT round_no, len(held) AS value_count, lower_fence, upper_fence,
           coalesce(value_count - lead(value_count) OVER (ORDER BY round_no), 0) AS removed
    FROM steps
"""

TIER_HISTORY_BACKFILL = """
    WITH runs AS (
        SELECT DISTINCT date_trunc('month', report_month)::DATE AS run_month
        FROM accounts WHERE report_month IS NOT NULL),
    seen AS (
        SELECT run_month, company, report_month,
               CASE WHEN NOT isnan(active_months) THEN active_months END AS active_months,
               CASE WHEN NOT isnan(margin) THEN margin END AS margin
        FROM runs JOIN accounts ON coalesce(date_trunc('month', report_month) <= run_month, true)),
    quartiles AS (
        SELECT run_month, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.75) AS q3
        FROM seen WHERE isfinite(margin) GROUP BY run_month),
    fenced AS (
        SELECT seen.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM seen LEFT JOIN quartiles USING (run_month))
    SELECT * EXCLUDE (lower_fence, upper_fence),
           CASE active_months WHEN 13 THEN 'New Tier 2 Status' WHEN 25 THEN 'New Tier 3 Status'
                ELSE 'No Status Change' END AS flagged_tiers,
           CASE WHEN margin NOT BETWEEN lower_fence AND upper_fence THEN margin
                END AS margin_outliers,
           lower_fence, upper_fence
    FROM fenced WHERE active_months IN (13, 25) OR margin_outliers IS NOT NULL
"""

COMPANY_PROFIT_RANKING = """
    WITH priced AS (
        SELECT *, (SELECT avg(DISTINCT margin) FROM accounts a
                   WHERE a.company = s.company AND isfinite(margin)
                     AND date_trunc('month', report_month) = date_trunc('month', date_generated)
                  ) AS margin
        FROM shipments s WHERE company IS NOT NULL AND date_generated IS NOT NULL),
    yearly AS (
        SELECT year(date_generated)::INT AS ship_year, company,
               coalesce(sum(charge), 0)::DOUBLE AS total_charge,
               coalesce(sum(charge) FILTER (margin IS NULL), 0)::DOUBLE AS uncovered_charge,
               coalesce(fsum(charge * margin), 0) AS gross_profit
        FROM priced GROUP BY ALL)
    SELECT *, rank() OVER ranked AS profit_rank,
           sum(greatest(gross_profit, 0)) OVER ranked
           / nullif(sum(greatest(gross_profit, 0)) OVER (PARTITION BY ship_year), 0)
           AS cumulative_share
    FROM yearly WINDOW ranked AS (PARTITION BY ship_year ORDER BY gross_profit DESC)
"""
