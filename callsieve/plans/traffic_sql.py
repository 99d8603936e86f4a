"""DuckDB SQL equivalents of the traffic and dashboard jobs."""

from callsieve.plans.profiles_sql import (
    BROAD_RULE,
    INCOMING,
    OUTGOING,
    SUBSCRIBER_FEATURES,
    SUSPECTS,
    rounded_ratio_sql,
)

# All call records, with a flag indicating whether the subscriber is blacklisted.
FLAGGED_CALLS = f"""
SELECT c.*, s.out_calls IS NOT NULL AS suspect
FROM cdr c LEFT JOIN ({SUSPECTS}) s ON c.msisdn IS NOT DISTINCT FROM s.msisdn
"""

DAILY_ROW_COUNTS = """
SELECT call_time::DATE AS call_date, false AS is_total, count(*) AS row_count FROM cdr GROUP BY 1
UNION ALL
SELECT NULL, true, count(*) FROM cdr
"""

TRAFFIC_SUMMARY = f"""
SELECT count(DISTINCT msisdn) AS subscribers, count(*) AS calls,
    {rounded_ratio_sql("sum(duration_seconds)", "count(duration_seconds)")} AS avg_duration,
    min(call_time) AS first_call, max(call_time) AS last_call
FROM cdr
"""

HOURLY_TRAFFIC = f"""
SELECT call_time::DATE AS call_date, hour(call_time)::INT AS hour_of_day,
    CASE WHEN {OUTGOING} THEN 'outgoing' WHEN {INCOMING} THEN 'incoming' ELSE 'other' END AS direction,
    count(*) AS calls,
    coalesce(sum(duration_seconds), 0)::BIGINT AS total_duration,
    count(*) FILTER (suspect) AS suspect_calls,
    coalesce(sum(duration_seconds) FILTER (suspect), 0)::BIGINT AS suspect_duration
FROM ({FLAGGED_CALLS})
GROUP BY ALL
"""

CALL_VOLUME_DISTRIBUTION = f"""
SELECT ['1-10', '11-50', '51-100', '101-500', '501-1000', '1000+'][bucket_no] AS bucket, bucket_no,
    count(*) AS subscribers
FROM (
    SELECT CASE WHEN count(*) <= 10 THEN 1 WHEN count(*) <= 50 THEN 2 WHEN count(*) <= 100 THEN 3
        WHEN count(*) <= 500 THEN 4 WHEN count(*) <= 1000 THEN 5 ELSE 6 END AS bucket_no
    FROM cdr WHERE {OUTGOING} GROUP BY msisdn
)
GROUP BY bucket_no
"""

DASHBOARD_KPIS = f"""
SELECT coalesce(COLUMNS(*), 0) FROM (
    SELECT count(*) AS subscribers,
        count(*) FILTER ({BROAD_RULE}) AS suspects,
        {rounded_ratio_sql(f"100 * count(*) FILTER ({BROAD_RULE})", "count(*)", 4)} AS fraud_rate_pct,
        {rounded_ratio_sql("sum(out_calls + in_calls)", "count(*)", 0)} AS avg_calls,
        {rounded_ratio_sql("sum(out_calls)", "count(*)", 0)} AS avg_out_calls,
        {rounded_ratio_sql("sum(in_calls)", "count(*)", 0)} AS avg_in_calls,
        {rounded_ratio_sql("sum(round(100 * out_avg_duration))", "100 * count(out_avg_duration)", 1)} AS avg_out_duration,
        {rounded_ratio_sql("sum(locations)", "count(*)", 0)} AS avg_locations
    FROM ({SUBSCRIBER_FEATURES})
)
"""
