"""DuckDB reference queries for the blacklist jobs. The stored blacklists' ``detected_at`` column is omitted."""

from callsieve.plans.profiles_sql import (
    BASIC_FEATURES,
    BROAD_RULE,
    LOCATION,
    OUTGOING,
    SUBSCRIBER_FEATURES,
    SUSPECTS,
    profiles_of,
    rounded_ratio_sql,
    strip_whitespace_sql,
)
from callsieve.plans.traffic_sql import FLAGGED_CALLS

STRICT_RULE = "(out_calls >= 3 AND (out_diversity >= 90 OR locations <= 3) AND 2 * out_peers >= out_calls)"

RULE_FLAGS = f"""
    coalesce(out_diversity >= 100 AND in_duration = 0 AND out_calls >= 30, false) AS bypass,
    devices >= 3 AND out_calls >= 3 AS device_rotation,
    coalesce(locations <= 3 AND out_diversity >= 85 AND out_calls >= 15, false) AS fixed_location,
    coalesce(active_hours <= 3 AND out_diversity >= 100 AND out_calls >= 7, false) AS burst,
    coalesce(out_diversity >= 95 AND in_calls >= 15, false) AS offnet,
    coalesce({BROAD_RULE}, false) AS broad
"""

_SINGLE_CELL_SUBSCRIBERS = f"""
SELECT * FROM (SELECT DISTINCT msisdn, lac, cell_id FROM cdr WHERE {OUTGOING})
QUALIFY count(*) OVER (PARTITION BY msisdn) = 1
"""

VOLUME_BLACKLIST = f"""
SELECT msisdn, calls, total_duration, avg_duration, short_call_pct, callees FROM ({BASIC_FEATURES}) WHERE calls > 50
"""

BROAD_BLACKLIST = SUSPECTS

EXCLUSIVE_CELL_SUBSCRIBERS = f"""
SELECT msisdn, count(*) AS out_calls FROM cdr WHERE {OUTGOING}
GROUP BY msisdn HAVING count(*) = count(*) FILTER (lac = '412' AND cell_id = '54312')
"""

STRICT_BLACKLIST = f"""
SELECT * FROM ({SUBSCRIBER_FEATURES})
WHERE {STRICT_RULE} AND msisdn IN (SELECT msisdn FROM ({EXCLUSIVE_CELL_SUBSCRIBERS}))
"""

HOTLIST_BLACKLIST = f"""
SELECT msisdn, lac, cell_id, out_calls, out_peers, out_diversity, locations
FROM ({_SINGLE_CELL_SUBSCRIBERS}) JOIN ({SUBSCRIBER_FEATURES}) USING (msisdn) SEMI JOIN hotlist_cells USING (lac, cell_id)
WHERE {STRICT_RULE}
"""

SUSPECT_CELLS = f"""
WITH callers AS (
    SELECT lac, cell_id, suspect, count(*) AS calls, count(*) OVER (PARTITION BY msisdn) AS cells_used
    FROM ({FLAGGED_CALLS}) WHERE {OUTGOING} GROUP BY msisdn, lac, cell_id, suspect
), cells AS (
    SELECT lac, cell_id, sum(calls)::BIGINT AS out_calls, count(*) AS callers,
        (sum(calls) FILTER (suspect))::BIGINT AS suspect_calls, count(*) FILTER (suspect) AS suspects,
        count(*) FILTER (suspect AND cells_used = 1) AS exclusive_suspects
    FROM callers WHERE lac IS NOT NULL AND cell_id IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (FROM hotlist_cells h WHERE h.lac = c.lac AND h.cell_id = c.cell_id) AS on_hotlist,
    row_number() OVER (ORDER BY exclusive_suspects DESC, suspect_calls DESC, lac, cell_id) AS rank
FROM cells c WHERE suspects > 0
"""

WEEKLY_BLACKLIST = f"""
SELECT week_start, msisdn, out_calls, out_diversity, devices, locations,
    row_number() OVER (PARTITION BY msisdn ORDER BY week_start) AS times_listed,
    min(week_start) OVER (PARTITION BY msisdn) AS first_week
FROM ({profiles_of("cdr", "date_trunc('week', call_time)::DATE AS week_start, msisdn")})
WHERE {BROAD_RULE}
"""

SCREEN_BY_RULES = f"""
SELECT *, bypass::INT + device_rotation::INT + fixed_location::INT + burst::INT + offnet::INT + broad::INT
    AS rules_matched
FROM (SELECT msisdn, out_calls, {RULE_FLAGS} FROM ({SUBSCRIBER_FEATURES}))
WHERE rules_matched > 0
"""

RULE_SHORT_CALLS = f"""
SELECT msisdn, calls, calls_per_day, avg_duration, devices, calls > 50 AS by_total, calls_per_day > 50 AS by_day
FROM ({BASIC_FEATURES})
WHERE avg_duration < 30 AND devices >= 3 AND (by_total OR by_day)
"""

_NUMBER = f"regexp_replace({strip_whitespace_sql('called_number')}, '^[+]', '')"

KNOWN_TARGET_CALLERS = f"""
WITH dialled AS (
    SELECT msisdn, suspect, {_NUMBER} AS number FROM ({FLAGGED_CALLS}) WHERE {OUTGOING}
), targets AS (
    SELECT number, count(DISTINCT [msisdn]) > 25 AS busy
    FROM dialled WHERE number <> '' AND number IN (SELECT {_NUMBER} FROM known_targets) GROUP BY number
)
SELECT *, CASE WHEN targets_called < 2 THEN 'incidental' WHEN on_blacklist THEN 'corroborated' ELSE 'new_lead' END
    AS finding
FROM (
    SELECT msisdn, count(*) AS out_calls, count(*) FILTER (NOT busy) AS target_calls,
        count(DISTINCT number) FILTER (NOT busy) AS targets_called, count(*) FILTER (busy) AS busy_target_calls,
        {rounded_ratio_sql("100 * count(*) FILTER (NOT busy)", "count(*)")} AS target_call_pct, suspect AS on_blacklist
    FROM dialled LEFT JOIN targets USING (number) GROUP BY msisdn, suspect
)
WHERE target_calls > 0 OR busy_target_calls > 0
"""

DETECTION_DELAY = f"""
WITH so_far AS (
    SELECT msisdn, date_trunc('hour', call_time) + INTERVAL 1 HOUR AS rebuilt_at,
        count(*) FILTER ({OUTGOING}) OVER earlier AS out_calls,
        count(DISTINCT called_number) FILTER ({OUTGOING}) OVER earlier AS out_peers,
        count(DISTINCT imei) OVER earlier AS devices, count(DISTINCT {LOCATION}) OVER earlier AS locations
    FROM cdr WINDOW earlier AS (PARTITION BY msisdn ORDER BY date_trunc('hour', call_time))
), listings AS (
    SELECT msisdn, min(rebuilt_at) AS first_listed_at
    FROM (SELECT *, {rounded_ratio_sql("100 * out_peers", "out_calls")} AS out_diversity FROM so_far)
    WHERE {BROAD_RULE} GROUP BY msisdn
)
SELECT l.msisdn, min(call_time) AS first_call, first_listed_at,
    (epoch_us(first_listed_at) - epoch_us(first_call)) / 3600000000 AS delay_hours,
    count(*) FILTER (call_time < first_listed_at) AS calls_before,
    count(*) FILTER (call_time >= first_listed_at) AS calls_after,
    coalesce(sum(duration_seconds) FILTER (call_time >= first_listed_at AND duration_seconds > 0), 0)::BIGINT
        AS duration_after,
    suspect AS still_listed
FROM listings l JOIN ({FLAGGED_CALLS}) c ON l.msisdn IS NOT DISTINCT FROM c.msisdn
WHERE {OUTGOING} GROUP BY l.msisdn, first_listed_at, suspect
"""
