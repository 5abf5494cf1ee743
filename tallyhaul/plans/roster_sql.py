"""SQL equivalents of the queries in `roster`."""

# Apply the alias rules to each roster name in order, one matching rule per recursive step.
_CANONICAL_NAMES = """
    WITH RECURSIVE steps(company, name, last_rule, changes) AS (
        SELECT company, company, NULL::BIGINT, 0::BIGINT
        FROM (SELECT company FROM rosters UNION SELECT company FROM manual_assignments)
        UNION ALL
        SELECT company, arg_min(canonical, rule_order), min(rule_order), changes + 1
        FROM steps JOIN company_aliases ON alias = name AND alias <> canonical
        WHERE last_rule IS NULL OR rule_order > last_rule
        GROUP BY company, changes)
    SELECT company, arg_max(name, changes) AS canonical_company, max(changes) AS changes
    FROM steps GROUP BY company
"""

CANONICALIZE_COMPANIES = f"""
    SELECT source_order, company, canonical_company, coalesce(changes, 0) AS changes
    FROM rosters LEFT JOIN ({_CANONICAL_NAMES}) USING (company)
"""

SALES_ROSTER = f"""
    WITH entries AS (
        SELECT 'file' AS origin, source_order AS origin_order, company, territory, note,
               replace(sales_rep, 'Tavi Orrendal', 'Tavian Orrendal') AS sales_rep
        FROM rosters
        UNION ALL
        SELECT 'manual', entry_order, company, NULL, NULL, sales_rep FROM manual_assignments)
    SELECT origin, origin_order, sales_rep, canonical_company AS company
    FROM entries LEFT JOIN ({_CANONICAL_NAMES}) USING (company)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sales_rep, canonical_company, territory, note ORDER BY origin, origin_order)
"""

ASSIGN_SALES_REP = f"""
    SELECT company, coalesce(sales_rep, 'Unassigned') AS sales_rep, origin
    FROM (SELECT DISTINCT company FROM shipments WHERE company IS NOT NULL)
    LEFT JOIN ({SALES_ROSTER}) USING (company)
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY origin, origin_order) = 1
"""

ROSTER_RECONCILIATION = f"""
    SELECT company, count(*) FILTER (ships) AS shipment_rows,
           count(*) FILTER (NOT ships) AS roster_rows, count(DISTINCT sales_rep) AS rep_count,
           CASE WHEN shipment_rows = 0 THEN 'not_shipping' WHEN rep_count = 0 THEN 'no_rep'
                WHEN rep_count > 1 THEN 'several_reps' ELSE 'ok' END AS finding
    FROM (SELECT company, sales_rep, false AS ships FROM ({SALES_ROSTER})
          UNION ALL SELECT company, NULL, true FROM shipments)
    WHERE company IS NOT NULL GROUP BY company
"""
