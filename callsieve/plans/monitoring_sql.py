"""DuckDB reference queries for the monitoring jobs."""

from callsieve.plans.profiles_sql import INCOMING, OUTGOING, SUSPECTS, profiles_of

CALL_DATA_QUALITY = f"""
SELECT call_time::DATE AS call_date, count(*) AS records, count(*) - count(DISTINCT cdr) AS repeats,
    count(*) FILTER (coalesce(msisdn, '') = '') AS missing_subscriber,
    count(*) FILTER (coalesce(call_type, '') NOT IN ('mSOriginating', 'mSTerminating', 'sms', 'callForwarding'))
        AS unknown_call_type,
    count(*) FILTER (regexp_full_match(coalesce(imei, ''), '0*')) AS missing_device,
    count(*) FILTER (coalesce(lac, '') = '' OR coalesce(cell_id, '') = '') AS missing_location,
    count(*) FILTER (
        {OUTGOING} AND coalesce(called_number, '') = '' OR {INCOMING} AND coalesce(calling_number, '') = ''
    ) AS missing_peer,
    count(*) FILTER (({OUTGOING} OR {INCOMING}) AND coalesce(duration_seconds, -1) < 0) AS bad_duration
FROM cdr
GROUP BY 1
"""

_CALLS_WITH_PERIOD = """(
    SELECT *, hours > quantile_disc(hours, 0.5) OVER () AS is_later
    FROM (SELECT *, epoch(date_trunc('hour', call_time)) / 3600 AS hours FROM cdr)
)"""

FEATURE_DRIFT = f"""
WITH readings AS (
    UNPIVOT (
        SELECT is_later, coalesce(COLUMNS(* EXCLUDE (is_later, msisdn)), 0)::DOUBLE
        FROM ({profiles_of(_CALLS_WITH_PERIOD, "is_later, msisdn")})
    ) ON COLUMNS(* EXCLUDE is_later) INTO NAME feature VALUE x
), deciles AS (
    SELECT feature, quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM readings WHERE NOT is_later GROUP BY feature
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_later) AS earlier, count(*) FILTER (is_later) AS later
    FROM readings JOIN deciles USING (feature)
    GROUP BY feature, x < cuts[1] - 1e-9, len([cut FOR cut IN cuts[2:] IF x > cut + 1e-9]),
        len([cut FOR cut IN cuts IF abs(x - cut) < 1e-9]) > 1
), shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature, sum(earlier)::BIGINT AS baseline_size, sum(later)::BIGINT AS current_size,
    sum((q - p) * ln(q / p)) AS psi,
    CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' ELSE 'none' END AS drift
FROM shares GROUP BY feature
"""

REVENUE_AT_RISK = f"""
SELECT coalesce(v.status, 'pending') AS status, count(*) AS suspects, sum(s.out_calls)::BIGINT AS out_calls,
    sum(seconds) / 60 AS out_minutes, out_minutes * 0.15 AS estimated_loss,
    sum(seconds / active_days) / 60 * 0.15 AS loss_per_day
FROM ({SUSPECTS}) s LEFT JOIN verdicts v USING (msisdn)
JOIN (SELECT msisdn, sum(greatest(duration_seconds, 0)) AS seconds FROM cdr WHERE {OUTGOING} GROUP BY msisdn) t
    ON s.msisdn IS NOT DISTINCT FROM t.msisdn
GROUP BY 1
"""
