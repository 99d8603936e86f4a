"""DuckDB SQL equivalents of the upload jobs."""

from callsieve.plans.profiles_sql import BROAD_RULE, SUBSCRIBER_FEATURES, profiles_of

_VALIDATED_LINES = """
SELECT *, CASE
    WHEN coalesce(raw_line, '') = '' THEN 'empty'
    WHEN len(fields) <> 12 THEN 'field_count'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        OR fields[1] LIKE '0000%' OR TRY_CAST(fields[1] AS TIMESTAMP) IS NULL THEN 'call_time'
    WHEN NOT regexp_full_match(fields[12], '(-?[0-9]{1,9})?') THEN 'duration'
    END AS reason
FROM (SELECT *, string_split(raw_line, ',') AS fields FROM cdr_uploads WHERE line_no <> 1)
"""

INGEST_CALL_UPLOADS = f"""
SELECT line_id, TRY_CAST(fields[1] AS TIMESTAMP) AS call_time, nullif(fields[2], '') AS call_type,
    nullif(fields[3], '') AS imsi, nullif(fields[4], '') AS imei, nullif(fields[5], '') AS msisdn,
    nullif(fields[6], '') AS lac, nullif(fields[7], '') AS cell_id, nullif(fields[8], '') AS last_lac,
    nullif(fields[9], '') AS last_cell_id, nullif(fields[10], '') AS calling_number,
    nullif(fields[11], '') AS called_number, TRY_CAST(fields[12] AS INT) AS duration_seconds
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

UPLOAD_QUARANTINE = f"""
SELECT line_id, file_name, line_no, raw_line, reason,
    count(reason) OVER (PARTITION BY file_name) AS file_rejects, count(*) OVER (PARTITION BY file_name) AS file_lines
FROM ({_VALIDATED_LINES})
QUALIFY reason IS NOT NULL
"""

_REFRESHED_PROFILES = profiles_of(
    f"(SELECT * FROM cdr UNION ALL BY NAME SELECT * FROM ({INGEST_CALL_UPLOADS}))"
)

REFRESH_FEATURES_WITH_UPLOADS = f"""
SELECT p.*, CASE
    WHEN NOT EXISTS (FROM cdr c WHERE c.msisdn IS NOT DISTINCT FROM p.msisdn) THEN 'inserted'
    WHEN EXISTS (FROM ({INGEST_CALL_UPLOADS}) u WHERE u.msisdn IS NOT DISTINCT FROM p.msisdn) THEN 'updated'
    ELSE 'kept' END AS outcome
FROM ({_REFRESHED_PROFILES}) p
"""

BLACKLIST_CHANGES = f"""
SELECT n.msisdn, CASE WHEN n.listed THEN 'added' ELSE 'removed' END AS movement,
    o.out_calls AS old_out_calls, n.out_calls AS new_out_calls,
    o.out_diversity AS old_out_diversity, n.out_diversity AS new_out_diversity,
    o.devices AS old_devices, n.devices AS new_devices, o.locations AS old_locations, n.locations AS new_locations
FROM (SELECT *, {BROAD_RULE} AS listed FROM ({_REFRESHED_PROFILES})) n
LEFT JOIN (SELECT *, {BROAD_RULE} AS listed FROM ({SUBSCRIBER_FEATURES})) o ON o.msisdn IS NOT DISTINCT FROM n.msisdn
WHERE n.listed <> coalesce(o.listed, false)
"""
