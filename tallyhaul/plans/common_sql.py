"""Shared fragments and helpers for the reference SQL.

The statements run in DuckDB against views named after the tables. They implement each rule in the
most direct way (dense calendars, all-pairs joins, recursion), so that they validate the distributed
plans independently rather than duplicate their logic.
"""

SHIPMENT_COLUMNS = """
    company, bill_of_lading, mode, charge::DOUBLE AS charge, date_generated, week_num
"""

STATUS_COLUMNS = """
    monthly_alert, monthly_yoy_alert, three_monthly_alert, six_monthly_alert, yoy_alert
"""

ALERT_SPECS = """
    (VALUES ('Monthly YOY Alert', 30, 365, true), ('YOY Alert', 365, 365, true),
            ('Six-Monthly Alert', 182, 182, true), ('Three-Monthly Alert', 90, 90, true),
            ('Monthly Alert', 30, 30, false)) AS specs(alert, n, lag, gated)
"""

TIER_CASE_EXPR = """
    CASE WHEN isnan(active_months) THEN 'No Tier Assigned'
         WHEN active_months <= 12 THEN 'Tier 1'
         WHEN active_months BETWEEN 13 AND 24 THEN 'Tier 2'
         WHEN active_months >= 25 THEN 'Tier 3'
         ELSE 'No Tier Assigned' END
"""


def over(statement: str, **tables: str) -> str:
    """Wrap `statement` in CTEs that override the named tables with the given queries."""
    input_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({query})" for name, query in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (SELECT * FROM new_{name})" for name in tables)
    return f"WITH {input_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"


def paired_t_sql(difference: str) -> str:
    """Build an aggregate expression for the paired t statistic of a dense series of differences."""
    return f"""
        CASE WHEN min({difference}) < max({difference})
             THEN avg({difference}) / stddev_samp({difference}) * sqrt(count(*))
             WHEN min({difference}) <> 0 THEN sign(min({difference})) * 'Infinity'::DOUBLE END
    """


def student_p_value_sql(t_stat: str, dof: str) -> str:
    """Build SQL for the two-sided p-value of `t_stat` with `dof` degrees of freedom.

    Uses the finite series from Abramowitz and Stegun, 26.7.3 and 26.7.4.
    """
    angle = f"atan(abs({t_stat}) / sqrt({dof}))"
    parity = f"({dof}) % 2"
    factors = f"""list_transform(
        range(({dof}) // 2 - 1, 0, -1),
        lambda j: cos({angle}) ^ 2 * (2 * j - 1 + {parity}) / (2 * j + {parity}))"""
    series = (
        f"list_reduce({factors}, lambda total, factor: 1 + total * factor, 1::DOUBLE)"
    )
    return f"""
        CASE WHEN {t_stat} IS NULL THEN NULL
             WHEN {parity} = 0 THEN greatest(0, 1 - sin({angle}) * {series})
             ELSE greatest(0, 1 - 2 / pi() * ({angle} + sin({angle}) * cos({angle}) * {series})) END
    """
