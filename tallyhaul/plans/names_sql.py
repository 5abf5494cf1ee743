"""SQL equivalents of the queries in `names`."""

from tallyhaul.plans.common_sql import over
from tallyhaul.plans.volume_sql import VOLUME_ALERT_RESULTS

RESOLVE_ALIAS_CHAINS = """
    WITH RECURSIVE pointers AS (
        SELECT alias, arg_min(canonical, rule_order) AS target
        FROM company_aliases WHERE alias <> canonical GROUP BY alias),
    reached(alias, name) AS (
        SELECT * FROM pointers
        UNION
        SELECT reached.alias, target FROM reached JOIN pointers ON pointers.alias = name)
    SELECT alias, any_value(name) FILTER (name NOT IN (SELECT alias FROM pointers)) AS final_name,
           CASE WHEN bool_or(name NOT IN (SELECT alias FROM pointers)) THEN count(*) END AS hops,
           bool_and(name IN (SELECT alias FROM pointers)) AS circular
    FROM reached GROUP BY alias
"""

COMPANY_NAME_GROUPS = """
    WITH RECURSIVE links(a, b) AS (
        SELECT DISTINCT unnest([alias, canonical]), unnest([canonical, alias])
        FROM company_aliases),
    reached(company, name) AS (
        SELECT a, a FROM links UNION SELECT company, b FROM reached JOIN links ON a = name)
    SELECT company, min(name) AS group_name, count(*) AS group_size FROM reached GROUP BY company
"""

_MERGED_SHIPMENTS = f"""
    SELECT shipments.* REPLACE (coalesce(group_name, shipments.company) AS company),
           shipments.company AS spelling
    FROM shipments LEFT JOIN ({COMPANY_NAME_GROUPS}) g ON g.company = shipments.company
"""

MERGED_COMPANY_ALERT_RESULTS = f"""
    SELECT company AS group_name, alert, spellings, previous_count, recent_count, status
    FROM ({over(VOLUME_ALERT_RESULTS, shipments=_MERGED_SHIPMENTS)})
    JOIN (SELECT company, count(DISTINCT spelling) AS spellings FROM ({_MERGED_SHIPMENTS}) GROUP BY company)
        USING (company)
"""

_NORMALIZED_NAME = "lower(regexp_replace(company, '[^A-Za-z0-9]', '', 'g'))"

ALIAS_SUGGESTIONS = f"""
    WITH known AS (SELECT DISTINCT company, {_NORMALIZED_NAME} AS skeleton FROM shipments),
    strangers AS (
        SELECT company, {_NORMALIZED_NAME} AS skeleton
        FROM (SELECT company FROM rosters EXCEPT SELECT company FROM known
              EXCEPT SELECT alias FROM company_aliases))
    SELECT s.company AS roster_name, k.company AS suggested_name,
           levenshtein(s.skeleton, k.skeleton)::INT AS distance
    FROM strangers s JOIN known k ON abs(length(s.skeleton) - length(k.skeleton)) <= 2
    WHERE s.skeleton <> '' AND k.skeleton <> '' AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY roster_name ORDER BY distance, suggested_name) = 1
"""
