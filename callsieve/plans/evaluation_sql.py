"""DuckDB reference queries for the evaluation jobs."""

from callsieve.plans.profiles_sql import rounded_ratio_sql

_VALID_TEST_SCORES = "SELECT * FROM past_scores WHERE split = 'test' AND label IN (0, 1) AND score BETWEEN 0 AND 1"

# Class counts at each distinct score, with cumulative sums in descending score order.
_THRESHOLD_COUNTS = f"""
SELECT *, (sum(frauds) OVER falling)::BIGINT AS tp, (sum(normals) OVER falling)::BIGINT AS fp,
    nullif(sum(frauds) OVER (PARTITION BY run_name), 0) AS positives,
    nullif(sum(normals) OVER (PARTITION BY run_name), 0) AS negatives
FROM (SELECT run_name, score, sum(label) AS frauds, sum(1 - label) AS normals FROM ({_VALID_TEST_SCORES}) GROUP BY ALL)
WINDOW falling AS (PARTITION BY run_name ORDER BY score DESC)
"""

CONFUSION_MATRIX = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT run_name,
        count(*) FILTER (label = 0 AND score <= 0.5) AS tn, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
        count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 1 AND score > 0.5) AS tp
    FROM ({_VALID_TEST_SCORES}) GROUP BY run_name
)
"""

# The confusion matrix plus AUC, computed from the rank sum of the fraud rows (Mann-Whitney U).
_RUN_METRICS = f"""
SELECT m.*, (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
FROM ({CONFUSION_MATRIX}) m JOIN (
    SELECT run_name, sum(label * mid_rank) AS rank_sum FROM (
        SELECT run_name, label, rank() OVER (PARTITION BY run_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mid_rank
        FROM ({_VALID_TEST_SCORES})
    ) GROUP BY run_name
) USING (run_name)
"""

EVALUATE_SCORED_RUNS = f"""
WITH results AS ({_RUN_METRICS}), classes AS (
    SELECT run_name, 'fraud' AS report_row, "precision", recall, f1, tp + fn AS support FROM results
    UNION ALL
    SELECT run_name, 'normal', coalesce(tn / nullif(tn + fn, 0), 0), coalesce(tn / nullif(tn + fp, 0), 0),
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0), tn + fp
    FROM results
), report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT run_name, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
    UNION ALL
    SELECT run_name, 'weighted', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY 1
)
SELECT report.*, (tn + tp) / (tn + fp + fn + tp) AS accuracy, auc FROM report JOIN results USING (run_name)
"""

METRICS_RECORD = f"""
SELECT run_name, train_size, train_positives, tn + fp + fn + tp AS test_size, fn + tp AS test_positives,
    fp + tp AS predicted_positives, "precision", recall, f1, auc, struct_pack(tn, fp, fn, tp) AS confusion
FROM ({_RUN_METRICS}) JOIN (
    SELECT run_name, count(*) FILTER (split = 'train' AND label IN (0, 1)) AS train_size,
        count(*) FILTER (split = 'train' AND label = 1) AS train_positives
    FROM past_scores GROUP BY run_name
) USING (run_name)
"""

METRICS_SUMMARY = f"""
SELECT run_name, train_size, train_positives, train_size - train_positives AS train_normals,
    test_size, test_positives, test_size - test_positives AS test_normals, predicted_positives, tn, fp, fn, tp,
    coalesce({rounded_ratio_sql("tp", "tp + fp", 4)}, 0) AS "precision", coalesce({rounded_ratio_sql("tp", "tp + fn", 4)}, 0) AS recall,
    coalesce({rounded_ratio_sql("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1, round(auc::DECIMAL(18, 14), 4)::DOUBLE AS auc
FROM (SELECT *, unnest(confusion) FROM ({METRICS_RECORD}))
"""

ROC_CURVE = f"""
WITH levels AS ({_THRESHOLD_COUNTS}), points AS (
    SELECT run_name, score, tp, fp, positives, negatives FROM levels
    WINDOW falling AS (PARTITION BY run_name ORDER BY score DESC)
    QUALIFY lag(score) OVER falling IS NULL OR lead(score) OVER falling IS NULL
        OR lead(frauds) OVER falling <> frauds OR lead(normals) OVER falling <> normals
    UNION ALL
    SELECT DISTINCT run_name, NULL, 0, 0, positives, negatives FROM levels
)
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY score DESC NULLS FIRST) - 1 AS point_no,
    score AS threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr
FROM points
"""

PRECISION_RECALL_CURVE = f"""
WITH levels AS ({_THRESHOLD_COUNTS}), points AS (
    SELECT run_name, score, tp / (tp + fp) AS "precision", coalesce(tp / positives, 1) AS recall FROM levels
    UNION ALL
    SELECT DISTINCT run_name, NULL, 1, 0 FROM levels
)
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY score NULLS LAST) AS point_no,
    score AS threshold, "precision", recall
FROM points
"""

SCORE_HISTOGRAM = f"""
WITH ranges AS (
    SELECT run_name, label, min(score) - if(min(score) = max(score), 0.5, 0) AS low,
        max(score) + if(min(score) = max(score), 0.5, 0) AS high
    FROM ({_VALID_TEST_SCORES}) GROUP BY run_name, label
), binned AS (
    SELECT run_name, label, score, least(floor((score - low) / (high - low) * 50), 49)::INT AS bin
    FROM ({_VALID_TEST_SCORES}) JOIN ranges USING (run_name, label)
)
SELECT run_name, label, bin, low + bin * (high - low) / 50 AS bin_low,
    low + (bin + 1) * (high - low) / 50 AS bin_high, count(score) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (run_name, label, bin)
GROUP BY ALL
"""

COMPARE_MODEL_RUNS = f"""
WITH runs AS (
    SELECT run_name, lag(run_name) OVER (ORDER BY run_name) AS previous_run, f1,
        lag(f1) OVER (ORDER BY run_name) AS previous_f1
    FROM ({CONFUSION_MATRIX})
), alerts AS (
    SELECT run_name, msisdn, max(score) > 0.5 AS flagged FROM ({_VALID_TEST_SCORES}) GROUP BY run_name, msisdn
)
SELECT r.*, f1 > previous_f1 AS improved, count(o.msisdn) AS shared,
    count(*) FILTER (n.flagged AND NOT o.flagged) AS newly_flagged,
    count(*) FILTER (o.flagged AND NOT n.flagged) AS cleared,
    count(*) FILTER (o.flagged AND n.flagged) AS still_flagged
FROM runs r JOIN alerts n USING (run_name) LEFT JOIN alerts o ON o.run_name = previous_run AND o.msisdn = n.msisdn
WHERE previous_run IS NOT NULL
GROUP BY ALL
"""
