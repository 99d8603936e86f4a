"""DuckDB SQL for the expected output of the call streams after all calls are processed."""

from callsieve.plans.blacklists_sql import RULE_FLAGS, STRICT_BLACKLIST
from callsieve.plans.profiles_sql import SUBSCRIBER_FEATURES, profiles_of

STREAM_SUBSCRIBER_FEATURES = SUBSCRIBER_FEATURES

STREAM_DAILY_RULE_ALERTS = f"""
SELECT call_date, msisdn, out_calls, out_diversity, {RULE_FLAGS}
FROM ({profiles_of("cdr", "call_time::DATE AS call_date, msisdn")})
WHERE bypass OR device_rotation OR fixed_location OR burst OR offnet OR broad
"""

STREAM_STRICT_BLACKLIST = f"SELECT msisdn, out_calls, out_peers, out_diversity, locations FROM ({STRICT_BLACKLIST})"

STREAM_VOLUME_ALERTS = """
SELECT msisdn, count(*) AS calls, list(call_time ORDER BY call_time)[51] AS crossed_at, 1::BIGINT AS notices
FROM cdr GROUP BY msisdn HAVING count(*) > 50
"""
