"""DuckDB SQL for the expected call store summary after all uploaded lines are ingested."""

from callsieve.plans.uploads_sql import INGEST_CALL_UPLOADS

STREAM_INGEST_UPLOADS = f"""
SELECT file_name, call_time::DATE AS call_date, count(*) AS records,
    coalesce(sum(duration_seconds), 0)::BIGINT AS total_duration,
    min(call_time) AS first_call, max(call_time) AS last_call
FROM ({INGEST_CALL_UPLOADS}) JOIN cdr_uploads USING (line_id)
GROUP BY ALL
"""
