"""DuckDB reference queries for the statistics and outlier jobs."""

from callsieve.operators import profiles
from callsieve.plans.profiles_sql import BASIC_FEATURES, OUTLIER_FEATURES

_BASIC_NAMES = ", ".join(map(repr, profiles.BASIC_FEATURES))
_OUTLIER_NAMES = ", ".join(map(repr, profiles.OUTLIER_FEATURES))


def _feature_zscores_sql(profiles_query: str) -> str:
    """Build a query returning one row per subscriber and feature, with its value ``x`` and z-score."""
    return f"""
SELECT *, if(min(x) OVER feature = max(x) OVER feature, 0, (x - avg(x) OVER feature) / stddev_pop(x) OVER feature) AS z
FROM (
    UNPIVOT (SELECT msisdn, coalesce(COLUMNS(* EXCLUDE msisdn), 0)::DOUBLE FROM ({profiles_query}))
    ON COLUMNS(* EXCLUDE msisdn) INTO NAME feature VALUE x
)
WINDOW feature AS (PARTITION BY feature)
"""


DESCRIBE_FEATURES = f"""
SELECT feature, count(x) AS subscribers, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM unnest([{_BASIC_NAMES}]) features (feature) LEFT JOIN ({_feature_zscores_sql(BASIC_FEATURES)}) USING (feature)
GROUP BY feature
"""

ABNORMAL_FEATURES = f"""
SELECT msisdn, feature, x AS feature_value, z FROM ({_feature_zscores_sql(BASIC_FEATURES)}) WHERE abs(z) > 2
"""

FEATURE_CORRELATION = f"""
WITH readings AS ({_feature_zscores_sql(OUTLIER_FEATURES)}), correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS r
    FROM readings a JOIN readings b ON a.msisdn IS NOT DISTINCT FROM b.msisdn
    GROUP BY a.feature, b.feature HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT * FROM (SELECT *, unnest([{_OUTLIER_NAMES}]) AS feature_b FROM (SELECT unnest([{_OUTLIER_NAMES}]) AS feature_a))
LEFT JOIN correlations USING (feature_a, feature_b)
"""

STANDARDIZE_FEATURES = f"""
SELECT * FROM (SELECT msisdn, feature, z FROM ({_feature_zscores_sql(OUTLIER_FEATURES)}))
PIVOT (max(z) FOR feature IN ({_OUTLIER_NAMES}))
"""

ZSCORE_OUTLIERS = f"""
SELECT msisdn, (count(*) FILTER (abs(z) > 3))::INT AS z_count, (z_count >= 3)::INT AS z_outlier
FROM ({_feature_zscores_sql(OUTLIER_FEATURES)}) GROUP BY msisdn
"""

IQR_OUTLIERS = f"""
WITH readings AS ({_feature_zscores_sql(OUTLIER_FEATURES)}), quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM readings GROUP BY feature
)
SELECT msisdn,
    (count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9))::INT AS iqr_count,
    (iqr_count >= 3)::INT AS iqr_outlier
FROM readings JOIN quartiles USING (feature) GROUP BY msisdn
"""

BEHAVIOUR_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT msisdn, calls_per_day, out_call_pct, devices, round(calls_per_day * 500)::BIGINT AS x,
        round(out_call_pct * 200)::BIGINT AS y, devices * 500 AS z
    FROM ({BASIC_FEATURES}) WHERE msisdn IS NOT NULL
), pairs AS (
    SELECT a.msisdn, b.msisdn AS neighbour
    FROM points a JOIN points b ON (a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2 <= 1000000
), cores AS (
    SELECT msisdn FROM pairs GROUP BY msisdn HAVING count(*) >= 10
), keyed (msisdn, cluster_key) USING KEY (msisdn) AS (
    SELECT msisdn, msisdn FROM cores
    UNION ALL
    SELECT neighbour, min(k.cluster_key)
    FROM keyed k JOIN pairs USING (msisdn) JOIN recurring.keyed held ON held.msisdn = neighbour
    WHERE k.cluster_key < held.cluster_key GROUP BY neighbour
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_key) AS cluster_size
    FROM (SELECT neighbour AS msisdn, min(cluster_key) AS cluster_key FROM keyed JOIN pairs USING (msisdn) GROUP BY 1)
)
SELECT msisdn, calls_per_day, out_call_pct, devices,
    CASE WHEN msisdn IN (FROM cores) THEN 'core' WHEN cluster_key IS NULL THEN 'noise' ELSE 'border' END AS role,
    cluster_key, cluster_size
FROM points LEFT JOIN members USING (msisdn)
"""
