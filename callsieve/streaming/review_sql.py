"""DuckDB SQL for the expected output of the verdict stream after all requests are processed."""

from callsieve.plans.review_sql import UPSERT_VERDICTS

STREAM_VERDICT_UPSERTS = UPSERT_VERDICTS
