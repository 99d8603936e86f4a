"""DuckDB SQL equivalents of the review jobs."""

from callsieve.plans.blacklists_sql import SCREEN_BY_RULES
from callsieve.plans.listings_sql import CALL_VOLUME_ORDER
from callsieve.plans.profiles_sql import (
    SUBSCRIBER_FEATURES,
    SUSPECTS,
    strip_whitespace_sql,
)

UPSERT_VERDICTS = """
WITH winners AS (
    SELECT coalesce(r.msisdn, '') AS msisdn, status, coalesce(remark, '') AS remark, reviewer,
        requested_at AS verified_at
    FROM verdict_requests r WHERE status IN ('confirmed', 'false_positive')
    QUALIFY row_number() OVER (PARTITION BY coalesce(r.msisdn, '') ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM verdicts ANTI JOIN winners USING (msisdn)
"""

APPLY_CASE_CHANGES = f"""
SELECT * FROM (
    SELECT * FROM review_cases
    UNION ALL
    SELECT case_id, {strip_whitespace_sql("msisdn")}, {strip_whitespace_sql("origin")}, {strip_whitespace_sql("remark")}, added_by, added_at,
        CASE WHEN {strip_whitespace_sql("kind")} = 'false_positive' THEN 'false_positive' ELSE 'fraud' END
    FROM case_entries ANTI JOIN review_cases USING (case_id)
    WHERE {strip_whitespace_sql("msisdn")} <> ''
) ANTI JOIN case_deletions USING (case_id)
"""

LIST_CASES = """
SELECT case_id, msisdn, coalesce(origin, '') AS origin, coalesce(remark, '') AS remark, added_by,
    strftime(c.added_at, '%Y-%m-%d %H:%M:%S') AS added_at, coalesce(c.kind, 'fraud') AS kind,
    row_number() OVER (ORDER BY c.added_at DESC, case_id DESC) AS rank,
    row_number() OVER (PARTITION BY coalesce(c.kind, 'fraud') ORDER BY c.added_at DESC, case_id DESC) AS kind_rank
FROM review_cases c
"""

REVIEW_COUNTS = """
SELECT (SELECT count(*) FROM verdicts WHERE status = 'confirmed') AS confirmed,
    (SELECT count(*) FROM verdicts WHERE status = 'false_positive') AS false_positives,
    (SELECT count(*) FROM verdicts) AS total_verdicts,
    (SELECT count(*) FROM review_cases WHERE kind = 'fraud' OR kind IS NULL) AS fraud_cases,
    (SELECT count(*) FROM review_cases WHERE kind = 'false_positive') AS false_positive_cases,
    (SELECT count(*) FROM review_cases) AS total_cases
"""

REVIEW_QUEUE = f"""
SELECT msisdn, out_calls, coalesce(v.status, 'pending') AS status, reviewer,
    (SELECT count(*) FROM review_cases c WHERE c.msisdn = s.msisdn) AS case_count,
    CASE WHEN v.status IS NULL THEN row_number() OVER (PARTITION BY v.status ORDER BY {CALL_VOLUME_ORDER}) END AS queue_rank
FROM ({SUSPECTS}) s LEFT JOIN verdicts v USING (msisdn)
"""

RULE_PRECISION_FROM_VERDICTS = f"""
WITH hits AS (
    SELECT rule_name, rules_matched, status
    FROM (SELECT * FROM ({SCREEN_BY_RULES}) LEFT JOIN verdicts USING (msisdn))
    UNPIVOT (hit FOR rule_name IN (bypass, device_rotation, fixed_location, burst, offnet, broad))
    WHERE hit
), counts AS (
    SELECT rule_name, count(rules_matched) AS flagged, count(*) FILTER (rules_matched = 1) AS flagged_alone,
        count(*) FILTER (status = 'confirmed') AS confirmed,
        count(*) FILTER (status = 'false_positive') AS false_positives
    FROM unnest(['bypass', 'device_rotation', 'fixed_location', 'burst', 'offnet', 'broad']) rules (rule_name)
    LEFT JOIN hits USING (rule_name) GROUP BY rule_name
)
SELECT *, flagged - confirmed - false_positives AS pending,
    confirmed / nullif(confirmed + false_positives, 0) AS "precision",
    confirmed / (SELECT nullif(count(*), 0) FROM verdicts SEMI JOIN cdr USING (msisdn) WHERE status = 'confirmed')
        AS recall
FROM counts
"""

RULE_THRESHOLD_SWEEP = f"""
SELECT min_calls, min_diversity, min_devices, count(out_calls) AS flagged,
    count(*) FILTER (status = 'confirmed') AS confirmed, count(*) FILTER (status = 'false_positive') AS false_positives
FROM (
    SELECT *, unnest([2, 3]) AS min_devices
    FROM (SELECT *, unnest([85, 90, 95, 100]) AS min_diversity FROM (SELECT unnest([3, 7, 15, 30]) AS min_calls))
)
LEFT JOIN (SELECT * FROM ({SUBSCRIBER_FEATURES}) LEFT JOIN verdicts USING (msisdn))
    ON out_calls >= min_calls AND (out_diversity >= min_diversity OR devices >= min_devices OR locations <= 3)
GROUP BY ALL
"""
