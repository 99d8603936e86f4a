"""Brute-force DuckDB reference queries for the device jobs. Suitable for small tables only."""

from callsieve.plans.profiles_sql import SUSPECTS

_DEVICE_LINK_CTES = """
links AS (
    SELECT DISTINCT msisdn, imei FROM cdr WHERE msisdn <> '' AND NOT regexp_full_match(imei, '0*')
), neighbours AS (
    SELECT DISTINCT a.msisdn, b.msisdn AS neighbour FROM links a JOIN links b USING (imei) WHERE a.msisdn <> b.msisdn
)"""

DEVICE_SHARING_GROUPS = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES}, reach AS (
    SELECT msisdn, neighbour AS other FROM neighbours
    UNION
    SELECT r.msisdn, n.neighbour FROM reach r JOIN neighbours n ON n.msisdn = r.other
), members AS (
    SELECT msisdn, min(other) AS group_key FROM reach GROUP BY msisdn
), totals AS (
    SELECT group_key, count(DISTINCT msisdn) AS group_size, count(DISTINCT imei) AS group_devices,
        count(DISTINCT msisdn) FILTER (out_calls IS NOT NULL) AS group_suspects
    FROM members JOIN links USING (msisdn) LEFT JOIN ({SUSPECTS}) USING (msisdn) GROUP BY group_key
)
SELECT * FROM members JOIN totals USING (group_key)
"""

HOPS_FROM_CONFIRMED_FRAUD = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES}, reached (msisdn, hops, nearest_confirmed) USING KEY (msisdn) AS (
    SELECT msisdn, 0, msisdn FROM verdicts SEMI JOIN cdr USING (msisdn) WHERE status = 'confirmed' AND msisdn <> ''
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_confirmed) FROM reached JOIN neighbours USING (msisdn)
    WHERE neighbour NOT IN (SELECT msisdn FROM recurring.reached) GROUP BY neighbour
)
SELECT * FROM reached
"""

SUSPECT_DEVICES = f"""
WITH {_DEVICE_LINK_CTES}, used AS (
    SELECT imei, count(*) AS subscribers, count(v.status) AS confirmed, count(s.out_calls) AS suspects,
        count(*) FILTER (v.status IS NULL AND s.out_calls IS NULL) AS bystanders
    FROM links
    LEFT JOIN ({SUSPECTS}) s USING (msisdn)
    LEFT JOIN (SELECT * FROM verdicts WHERE status = 'confirmed') v USING (msisdn)
    GROUP BY imei
)
SELECT *, row_number() OVER (ORDER BY confirmed DESC, suspects DESC, bystanders, imei) AS rank
FROM used WHERE confirmed + suspects > 0
"""
