"""DuckDB reference queries for the labelling jobs."""

from callsieve.plans.blacklists_sql import STRICT_BLACKLIST
from callsieve.plans.profiles_sql import (
    BASIC_FEATURES,
    BROAD_RULE,
    SUBSCRIBER_FEATURES,
    SUSPECTS,
)

VOTES = f"""
SELECT msisdn, (calls > 50)::INT + (short_call_pct > 60)::INT + (cells <= 3)::INT + (devices >= 2)::INT
    + (calls_per_day > 20)::INT AS votes, (votes >= 2)::INT AS label
FROM ({BASIC_FEATURES})
"""

LABEL_BY_CASE_LIST = f"""
SELECT *, (EXISTS (FROM review_cases c WHERE c.msisdn = p.msisdn AND coalesce(kind, 'fraud') = 'fraud'))::INT AS label
FROM ({SUBSCRIBER_FEATURES}) p
"""

FEEDBACK_LABELS = f"""
WITH latest AS (
    SELECT * FROM (
        SELECT msisdn, status = 'confirmed' AS fraud, 'verdict' AS origin, verified_at AS decided_at, 0 AS case_id
        FROM verdicts WHERE status IN ('confirmed', 'false_positive')
        UNION ALL
        SELECT msisdn, coalesce(kind, 'fraud') = 'fraud', 'case', added_at, case_id
        FROM review_cases WHERE coalesce(kind, 'fraud') IN ('fraud', 'false_positive')
    )
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY decided_at DESC, origin = 'case', case_id DESC) = 1
)
SELECT msisdn, {BROAD_RULE}::INT AS rule_label, coalesce(fraud::INT, rule_label) AS label,
    coalesce(origin, 'rule') AS label_origin
FROM ({SUBSCRIBER_FEATURES}) LEFT JOIN latest USING (msisdn)
"""

CLASS_BALANCE = f"""
WITH schemes AS (
    SELECT *, (SELECT count(*) FROM (SELECT DISTINCT msisdn FROM cdr)) AS population, unnest([0, 1]) AS label FROM (
        SELECT 'vote' AS scheme, count(*) AS frauds FROM ({VOTES}) WHERE label = 1
        UNION ALL SELECT 'rule', count(*) FROM ({SUSPECTS})
        UNION ALL SELECT 'strict', count(*) FROM ({STRICT_BLACKLIST})
    )
)
SELECT scheme, label, if(label = 1, frauds, population - frauds) AS subscribers,
    coalesce(100 * subscribers / nullif(population, 0), 0) AS pct,
    if(label = 1, (population - frauds) / greatest(frauds, 1), 1) AS weight
FROM schemes
"""
