"""SQL equivalents of the queries in `significance`."""

from tallyhaul.plans.common_sql import paired_t_sql, student_p_value_sql
from tallyhaul.plans.volume_sql import PAIR_PERIODS, build_alert_tests_sql

UNGATED_MONTHLY_YOY_TEST = f"""
    SELECT *, round({student_p_value_sql("t_stat", "29")}, 6) AS p_value
    FROM (SELECT company, sum(previous_count)::BIGINT AS previous_count,
                 sum(recent_count)::BIGINT AS recent_count, {paired_t_sql("difference")} AS t_stat
          FROM ({PAIR_PERIODS}) GROUP BY company)
"""

_DENSE_PAIRS = """
    WITH daily AS (
        SELECT company, date_generated::DATE - DATE '2023-04-04' AS k,
               count(bill_of_lading) AS bills, sum(charge) AS charge
        FROM shipments WHERE company IS NOT NULL AND k BETWEEN 0 AND 179 GROUP BY ALL)
    SELECT c.company, coalesce(p.bills, 0) AS bills_before, coalesce(r.bills, 0) AS bills_now,
           coalesce(p.charge, 0) AS charge_before, coalesce(r.charge, 0) AS charge_now
    FROM (SELECT company, unnest(range(90)) AS k FROM daily GROUP BY company) c
    LEFT JOIN daily p ON p.company = c.company AND p.k = c.k
    LEFT JOIN daily r ON r.company = c.company AND r.k = c.k + 90
"""

CHARGE_PAIRED_T_TEST = f"""
    SELECT *, round({student_p_value_sql("t_stat", "89")}, 6) AS p_value
    FROM (SELECT company, sum(charge_before)::DOUBLE AS previous_charge,
                 sum(charge_now)::DOUBLE AS recent_charge,
                 {paired_t_sql("charge_before - charge_now")} AS t_stat
          FROM ({_DENSE_PAIRS}) GROUP BY company)
"""

UNPAIRED_VOLUME_TEST = f"""
    WITH moments AS (
        SELECT company, avg(bills_before) AS previous_mean, avg(bills_now) AS recent_mean,
               (var_samp(bills_before) + var_samp(bills_now)) / 2 AS pooled
        FROM ({_DENSE_PAIRS}) GROUP BY company)
    SELECT *, round({student_p_value_sql("t_stat", "178")}, 6) AS p_value
    FROM (SELECT * EXCLUDE (pooled),
                 CASE WHEN pooled > 0 THEN (previous_mean - recent_mean) / sqrt(pooled * 2 / 90)
                      WHEN previous_mean <> recent_mean
                      THEN sign(previous_mean - recent_mean) * 'Infinity'::DOUBLE END AS t_stat
          FROM moments)
"""

# Evaluate the normal CDF using its power series (Abramowitz and Stegun, 26.2.11).
_NORMAL_P_VALUE = """
    1 - sqrt(2 / pi()) * exp(-z_stat * z_stat / 2) * abs(z_stat) * list_reduce(
        list_transform(range(300, 0, -1), lambda j: z_stat * z_stat / (2 * j + 1)),
        lambda total, factor: 1 + total * factor, 1::DOUBLE)
"""

SIGNED_RANK_VOLUME_TEST = f"""
    WITH differences AS (SELECT company, bills_before - bills_now AS d FROM ({_DENSE_PAIRS})),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY company, abs(d)) AS ties,
               rank() OVER (PARTITION BY company ORDER BY abs(d)) + (ties - 1) / 2 AS mean_rank
        FROM differences WHERE d <> 0),
    tests AS (
        SELECT company, count(d) AS pairs, coalesce(sum(mean_rank) FILTER (d > 0), 0) AS w_plus,
               (w_plus - pairs * (pairs + 1) / 4)
               / sqrt(pairs * (pairs + 1) * (2 * pairs + 1) / 24 - sum(ties * ties - 1) / 48)
                   AS z_stat
        FROM (SELECT DISTINCT company FROM differences) LEFT JOIN ranked USING (company)
        GROUP BY company)
    SELECT *, abs(round({_NORMAL_P_VALUE}, 6)) AS p_value FROM tests
"""

FALSE_DISCOVERY_CORRECTION = f"""
    WITH scaled AS (
        SELECT *, p / cume_dist() OVER (PARTITION BY alert ORDER BY p) AS scaled_p
        FROM ({build_alert_tests_sql()}) WHERE p IS NOT NULL),
    adjusted AS (SELECT *, min(scaled_p) OVER (PARTITION BY alert ORDER BY p DESC) AS q FROM scaled)
    SELECT company, alert, status, round(p, 6) AS p_value, round(q, 6) AS q_value,
           q < 0.01 AS confirmed
    FROM adjusted
"""
