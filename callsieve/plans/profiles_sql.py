"""DuckDB SQL equivalents of the profile jobs, plus SQL fragments shared with other queries."""

OUTGOING = "call_type = 'mSOriginating'"
INCOMING = "call_type = 'mSTerminating'"
LOCATION = "lac || '-' || cell_id"
BROAD_RULE = (
    "(out_calls >= 15 AND (out_diversity >= 85 OR devices >= 3 OR locations <= 3))"
)


def rounded_ratio_sql(numerator: str, denominator: str, decimals: int = 2) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif({denominator}, 0)"
    scale = 10**decimals
    return f"CAST(sign({dividend}) * ((2 * {scale} * abs({dividend}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / {scale}"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that trims Unicode whitespace from ``expr``, treating null as an empty string."""
    whitespace = r"[\p{Z}\t\n\v\f\r\x{85}]+"
    return (
        f"regexp_replace(coalesce({expr}, ''), '^{whitespace}|{whitespace}$', '', 'g')"
    )


def profiles_of(calls: str, keys: str = "msisdn") -> str:
    """Return SQL that aggregates the 16 profile features from the table or subquery ``calls``."""
    out_filter = f"FILTER ({OUTGOING})"
    in_filter = f"FILTER ({INCOMING})"
    return f"""
SELECT {keys},
    count(*) {out_filter} AS out_calls,
    count(*) {in_filter} AS in_calls,
    coalesce(sum(duration_seconds) {out_filter}, 0)::BIGINT AS out_duration,
    coalesce(sum(duration_seconds) {in_filter}, 0)::BIGINT AS in_duration,
    {rounded_ratio_sql(f"sum(duration_seconds) {out_filter}", f"count(duration_seconds) {out_filter}")} AS out_avg_duration,
    {rounded_ratio_sql(f"sum(duration_seconds) {in_filter}", f"count(duration_seconds) {in_filter}")} AS in_avg_duration,
    {rounded_ratio_sql(f"100 * count(DISTINCT called_number) {out_filter}", f"count(*) {out_filter}")} AS out_diversity,
    {rounded_ratio_sql(f"100 * count(DISTINCT calling_number) {in_filter}", f"count(*) {in_filter}")} AS in_diversity,
    count(DISTINCT {LOCATION}) AS locations,
    count(DISTINCT {LOCATION}) {out_filter} AS out_locations,
    count(DISTINCT {LOCATION}) {in_filter} AS in_locations,
    count(DISTINCT date_trunc('hour', call_time)) {out_filter} AS active_hours,
    count(DISTINCT imei) AS devices,
    count(DISTINCT called_number) {out_filter} AS out_peers,
    count(DISTINCT calling_number) {in_filter} AS in_peers,
    count(DISTINCT call_time::DATE) AS active_days
FROM {calls}
GROUP BY ALL
"""


SUBSCRIBER_FEATURES = profiles_of("cdr")
SUSPECTS = f"SELECT * FROM ({SUBSCRIBER_FEATURES}) WHERE {BROAD_RULE}"

BASIC_FEATURES = f"""
SELECT msisdn,
    count(*) AS calls,
    coalesce(sum(duration_seconds), 0)::BIGINT AS total_duration,
    {rounded_ratio_sql("sum(duration_seconds)", "count(duration_seconds)")} AS avg_duration,
    {rounded_ratio_sql("100 * count(*) FILTER (duration_seconds < 30)", "count(*)")} AS short_call_pct,
    count(DISTINCT called_number) AS callees,
    count(DISTINCT imei) AS devices,
    count(DISTINCT cell_id) AS cells,
    count(DISTINCT lac) AS areas,
    count(DISTINCT call_time::DATE) AS active_days,
    {rounded_ratio_sql("count(*)", "count(DISTINCT call_time::DATE)")} AS calls_per_day,
    {rounded_ratio_sql("epoch_us(max(call_time)) - epoch_us(min(call_time))", "3600000000")} AS activity_span_hours,
    {rounded_ratio_sql(f"100 * count(*) FILTER ({OUTGOING})", "count(*)")} AS out_call_pct
FROM cdr
GROUP BY msisdn
"""

OUTLIER_FEATURES = f"""
SELECT p.msisdn, calls, out_calls, in_calls, total_duration, out_duration, in_duration, out_avg_duration,
    in_avg_duration, out_diversity, in_diversity, locations, out_locations, in_locations
FROM ({SUBSCRIBER_FEATURES}) p JOIN ({BASIC_FEATURES}) b ON p.msisdn IS NOT DISTINCT FROM b.msisdn
"""

CLEAN_FEATURE_MATRIX = f"""
SELECT msisdn, coalesce(COLUMNS(* EXCLUDE msisdn), 0)::DOUBLE FROM ({SUBSCRIBER_FEATURES})
"""

LOOKUP_SUBSCRIBERS = f"""
SELECT request_id, p.*
FROM lookup_requests r JOIN ({SUBSCRIBER_FEATURES}) p ON p.msisdn = {strip_whitespace_sql("r.msisdn")}
WHERE p.msisdn <> ''
"""
