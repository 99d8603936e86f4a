"""DuckDB reference queries for the listing jobs."""

from callsieve.plans.profiles_sql import BASIC_FEATURES, SUBSCRIBER_FEATURES, SUSPECTS

CALL_VOLUME_ORDER = "out_calls DESC, msisdn NULLS LAST"

_DISPLAY_PROFILES = f"""
SELECT msisdn, out_calls, in_calls, coalesce(out_diversity, 0) AS out_diversity,
    coalesce(in_diversity, 0) AS in_diversity, out_duration, in_duration, locations, active_hours, devices,
    out_peers, in_peers, active_days
FROM ({SUBSCRIBER_FEATURES})
"""

RANK_BLACKLIST = f"""
WITH ranked AS (
    SELECT msisdn, out_calls, out_avg_duration, out_diversity,
        row_number() OVER (ORDER BY {CALL_VOLUME_ORDER}) AS "default",
        row_number() OVER (ORDER BY out_avg_duration NULLS LAST, {CALL_VOLUME_ORDER}) AS shortest,
        row_number() OVER (ORDER BY out_diversity DESC NULLS FIRST, {CALL_VOLUME_ORDER}) AS diverse,
        row_number() OVER (
            ORDER BY out_diversity::DECIMAL(18, 2) - out_avg_duration::DECIMAL(18, 2) DESC NULLS FIRST, {CALL_VOLUME_ORDER}
        ) AS "both"
    FROM ({SUSPECTS})
)
SELECT sort_order, rank, (rank + 19) // 20 AS page, msisdn, out_calls,
    coalesce(out_avg_duration, 0) AS out_avg_duration, coalesce(out_diversity, 0) AS out_diversity
FROM ranked UNPIVOT (rank FOR sort_order IN ("default", shortest, diverse, "both"))
"""

SEARCH_BLACKLIST = f"""
SELECT *, (total + 19) // 20 AS pages
FROM (
    SELECT search_text, page::BIGINT AS page,
        row_number() OVER (PARTITION BY search_text ORDER BY {CALL_VOLUME_ORDER}) AS rank,
        msisdn, out_calls, count(*) OVER (PARTITION BY search_text) AS total
    FROM (VALUES ('', 2), ('55', 1), ('4%7', 1), ('1_3', 1)) requests (search_text, page)
    JOIN ({SUSPECTS}) ON search_text = '' OR msisdn LIKE '%' || search_text || '%'
)
WHERE (rank + 19) // 20 = page
"""

REVIEW_SUGGESTIONS = f"""
SELECT (row_number() OVER (ORDER BY {CALL_VOLUME_ORDER}))::INT AS rank, msisdn, right(msisdn, 6) AS msisdn_tail,
    out_calls, out_diversity, locations, devices
FROM ({SUSPECTS})
QUALIFY rank <= 50
"""

SEVERITY_BANDS = f"""
SELECT s.msisdn,
    CASE WHEN out_calls > 100 THEN 'high' WHEN out_calls > 30 THEN 'medium' ELSE 'none' END AS out_calls_band,
    CASE WHEN out_diversity >= 85 THEN 'high' WHEN out_diversity >= 50 THEN 'medium' ELSE 'none' END
        AS out_diversity_band,
    CASE WHEN locations <= 3 THEN 'high' ELSE 'none' END AS locations_band,
    CASE WHEN active_hours <= 3 THEN 'high' ELSE 'none' END AS active_hours_band,
    CASE WHEN s.devices >= 3 THEN 'high' ELSE 'none' END AS devices_band,
    CASE WHEN calls > 1000 THEN 'high' WHEN calls > 200 THEN 'medium' ELSE 'none' END AS calls_band,
    CASE WHEN short_call_pct > 70 THEN 'high' WHEN short_call_pct > 40 THEN 'medium' ELSE 'none' END
        AS short_call_pct_band,
    CASE WHEN calls_per_day > 50 THEN 'high' WHEN calls_per_day > 20 THEN 'medium' ELSE 'none' END
        AS calls_per_day_band
FROM ({SUSPECTS}) s JOIN ({BASIC_FEATURES}) b ON s.msisdn IS NOT DISTINCT FROM b.msisdn
"""

RANK_TRAIN_SUSPECTS = f"""
SELECT run_name, msisdn, row_number() OVER listing AS rank, (row_number() OVER listing + 19) // 20 AS page,
    count(*) OVER (PARTITION BY run_name) AS total, p.* EXCLUDE (msisdn)
FROM (SELECT DISTINCT run_name, msisdn FROM past_scores WHERE split = 'train' AND label = 1)
JOIN ({_DISPLAY_PROFILES}) p USING (msisdn)
WINDOW listing AS (PARTITION BY run_name ORDER BY {CALL_VOLUME_ORDER})
"""

RANK_TEST_SUSPECTS = f"""
SELECT run_name, msisdn, row_number() OVER listing AS rank, (row_number() OVER listing + 19) // 20 AS page,
    count(*) OVER (PARTITION BY run_name) AS total, score,
    CASE WHEN score >= 0.9 THEN 'high' ELSE 'medium' END AS score_band, p.* EXCLUDE (msisdn)
FROM (
    SELECT run_name, msisdn, max(score) AS score FROM past_scores
    WHERE split = 'test' AND score > 0.5 AND score <= 1 GROUP BY ALL
)
JOIN ({_DISPLAY_PROFILES}) p USING (msisdn)
WINDOW listing AS (PARTITION BY run_name ORDER BY score DESC, msisdn)
"""
