"""Reference SQL for the queries in `billing`."""

CHARGE_QUANTILES_BY_MODE = """
    SELECT mode, count(*) AS value_count, quantile_cont(charge::DOUBLE, 1 / 4) AS q1,
           median(charge::DOUBLE) AS median, quantile_cont(charge::DOUBLE, 3 / 4) AS q3
    FROM shipments WHERE mode IS NOT NULL AND charge IS NOT NULL GROUP BY mode
"""

WEIGHT_OUTLIERS = """
    WITH weighed AS (SELECT * FROM shipment_details WHERE NOT isnan(total_weight)),
    quartiles AS (
        SELECT mode, quantile_cont(total_weight, 1 / 4) AS q1,
               quantile_cont(total_weight, 3 / 4) AS q3
        FROM weighed GROUP BY mode)
    SELECT mode, company, bill_of_lading, total_weight, q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM weighed JOIN quartiles USING (mode)
    WHERE total_weight NOT BETWEEN lower_fence AND upper_fence
"""

CHARGE_OUTLIERS_BY_COMPANY = """
    WITH lists AS (
        SELECT company, mode, list(charge::DECIMAL(28, 2) ORDER BY charge) AS xs,
               count(*) - 1 AS a, 3 * a AS b
        FROM shipments WHERE company IS NOT NULL AND mode IS NOT NULL AND charge IS NOT NULL
        GROUP BY company, mode),
    quartiles AS (
        SELECT company, mode, unnest(xs) AS charge,
               0.25 * (xs[a // 4 + 1] * (4 - a % 4) + xs[(a + 3) // 4 + 1] * (a % 4)) AS low,
               0.25 * (xs[b // 4 + 1] * (4 - b % 4) + xs[(b + 3) // 4 + 1] * (b % 4)) AS high
        FROM lists)
    SELECT company, mode, count(*) AS charges, low::DOUBLE AS q1, high::DOUBLE AS q3,
           count(*) FILTER (charge < low - 1.5 * (high - low)) AS low_outliers,
           count(*) FILTER (charge > high + 1.5 * (high - low)) AS high_outliers
    FROM quartiles GROUP BY company, mode, low, high
"""

# Use integer cents because DuckDB divides decimals as doubles.
CHARGE_BRIDGE = """
    WITH priced AS (
        SELECT company, mode, (charge::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
               date_generated >= DATE '2023-07-03' AS is_recent
        FROM shipments
        WHERE company IS NOT NULL AND charge IS NOT NULL
          AND date_generated::DATE BETWEEN DATE '2023-04-04' AND DATE '2023-09-30'),
    levels AS (
        SELECT company, grouping(mode) = 1 AS whole,
               coalesce(sum(cents) FILTER (NOT is_recent), 0) AS c0,
               coalesce(sum(cents) FILTER (is_recent), 0) AS c1,
               count(*) FILTER (NOT is_recent) AS n0, count(*) FILTER (is_recent) AS n1,
               CASE WHEN n0 = 0 THEN c1 ELSE sign(c0) * ((2 * abs(c0) * n1 + n0) // (2 * n0))
                    END AS repriced
        FROM priced GROUP BY company, ROLLUP (mode))
    SELECT company, sum(c0) FILTER (whole) / 100 AS previous_charge,
           sum(c1) FILTER (whole) / 100 AS recent_charge,
           sum(repriced - c0) FILTER (whole) / 100 AS volume_effect,
           sum(CASE WHEN whole THEN -repriced ELSE repriced END) / 100 AS mix_effect,
           sum(c1 - repriced) FILTER (NOT whole) / 100 AS price_effect
    FROM levels GROUP BY company
"""

BILL_RECONCILIATION = """
    WITH billed AS (
        SELECT company, bill_of_lading, count(*) AS n, sum(charge) AS total
        FROM shipments GROUP BY ALL),
    detailed AS (
        SELECT company, bill_of_lading, count(*) AS n, sum(charge) AS total
        FROM shipment_details GROUP BY ALL)
    SELECT company, bill_of_lading, coalesce(s.n, 0) AS shipment_rows,
           coalesce(d.n, 0) AS detail_rows, coalesce(s.total, 0)::DOUBLE AS shipment_charge,
           coalesce(d.total, 0)::DOUBLE AS detail_charge,
           CASE WHEN d.n IS NULL THEN 'only_in_shipments' WHEN s.n IS NULL THEN 'only_in_details'
                WHEN s.n <> d.n THEN 'row_count_differs'
                WHEN coalesce(s.total, 0) <> coalesce(d.total, 0) THEN 'charge_differs'
                END AS finding
    FROM billed s FULL JOIN detailed d USING (company, bill_of_lading)
    WHERE company IN (SELECT company FROM shipment_details) AND bill_of_lading IS NOT NULL
      AND finding IS NOT NULL
"""

CARRIER_MODE_ROLLUP = """
    SELECT CASE grouping(mode, cleaned_carrier) WHEN 0 THEN 'carrier' WHEN 1 THEN 'mode'
                ELSE 'all' END AS grain,
           mode, cleaned_carrier, count(bill_of_lading) AS shipment_count,
           coalesce(sum(charge), 0)::DOUBLE AS total_charge,
           coalesce(fsum(pounds), 0) AS total_weight,
           sum(charge) FILTER (pounds IS NOT NULL) / fsum(pounds) FILTER (charge IS NOT NULL)
               AS charge_per_pound
    FROM (SELECT *, CASE WHEN isfinite(total_weight) AND total_weight > 0 THEN total_weight END
                    AS pounds
          FROM shipment_details)
    GROUP BY ROLLUP (mode, cleaned_carrier)
"""

SHIPMENT_QUALITY_PROFILE = """
    SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
           row_count - count(company) AS null_company,
           row_count - count(bill_of_lading) AS null_bill, row_count - count(mode) AS null_mode,
           row_count - count(charge) AS null_charge, row_count - count(date_generated) AS null_date,
           row_count - count(week_num) AS null_week, row_count - count(DISTINCT s) AS repeated_rows,
           count(*) FILTER (loaded_at::DATE - date_generated::DATE > 7) AS late_rows,
           count(*) FILTER (week_num <> weekofyear(date_generated)) AS week_mismatches
    FROM shipments s GROUP BY load_month
"""
