"""DuckDB statements of what the jobs in :mod:`wordsway.plans.runs` return."""

_VALID_PREDICTIONS = """decided AS (
    SELECT * FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1)
)"""
_VALID_PROBABILITIES = """scored AS (
    SELECT * FROM prediction_log WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1
)"""
_CLASS_METRICS = f"""{_VALID_PREDICTIONS},
class_counts AS (
    SELECT run_id, class,
           count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct
    FROM (SELECT run_id, unnest([0, 1]) AS class FROM scoring_runs)
    LEFT JOIN decided USING (run_id) GROUP BY run_id, class
),
classes AS (
    SELECT run_id, class AS label, support, predicted, correct,
           coalesce(correct / nullif(predicted, 0), 0) AS "precision",
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
    FROM class_counts
)"""

PER_CLASS_METRICS = f"WITH {_CLASS_METRICS} SELECT * FROM classes"

EVALUATION_REPORT = f"""
WITH {_CLASS_METRICS}
SELECT run_id, classifier, sum(support)::BIGINT AS n,
       sum(correct) / nullif(n, 0) AS accuracy,
       sum(support * "precision") / nullif(n, 0) AS "precision",
       sum(support * recall) / nullif(n, 0) AS recall,
       sum(support * f1) / nullif(n, 0) AS f1,
       train_seconds, predict_seconds
FROM scoring_runs JOIN classes USING (run_id)
GROUP BY run_id, classifier, train_seconds, predict_seconds
"""

COMPARISON_SERIES = f"""
SELECT run_id, measure,
       CASE WHEN measure LIKE '%seconds' THEN 'timing' ELSE 'metrics' END AS chart,
       classifier, value
FROM ({EVALUATION_REPORT}) UNPIVOT INCLUDE NULLS (
    value FOR measure IN (accuracy, "precision", recall, f1, train_seconds, predict_seconds)
)
"""

CONFUSION_MATRICES = f"""
WITH {_VALID_PREDICTIONS},
cells AS (
    SELECT grid.*, count(row_id) AS n
    FROM (
        SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
        FROM scoring_runs
    ) grid
    LEFT JOIN decided USING (run_id, label, prediction) GROUP BY ALL
)
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, label), 0), 0) AS label_share
FROM cells
"""

CONFUSION_GRIDS = f"""
SELECT run_id, label,
       max(n) FILTER (prediction = 0) AS predicted_0, max(n) FILTER (prediction = 1) AS predicted_1
FROM ({CONFUSION_MATRICES}) GROUP BY ALL
"""

PAIRED_RUN_COMPARISON = f"""
WITH {_VALID_PREDICTIONS},
outcomes AS (SELECT DISTINCT run_id, row_id, label = prediction AS ok FROM decided)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       coalesce((only_a_right - only_b_right) ** 2
                / nullif(only_a_right + only_b_right, 0), 0) AS chi_square
FROM outcomes a JOIN outcomes b ON a.row_id = b.row_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

THRESHOLD_SWEEP = f"""
WITH {_VALID_PROBABILITIES},
tried AS (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scored),
cells AS (
    SELECT run_id, threshold_pct,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 1) AS tp,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 0) AS fp,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 1) AS fn,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 0) AS tn
    FROM tried GROUP BY run_id, threshold_pct
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       row_number() OVER (PARTITION BY run_id ORDER BY tp + tn DESC, threshold_pct) = 1 AS is_best
FROM cells
"""

RANKING_METRICS = f"""
WITH {_VALID_PROBABILITIES},
ranked AS (
    SELECT run_id, label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY run_id ORDER BY probability DESC) AS precision_here
    FROM scored WINDOW rising AS (PARTITION BY run_id ORDER BY probability)
)
SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_id
"""

CALIBRATION_BINS = f"""
WITH {_VALID_PROBABILITIES}
SELECT run_id, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS positive_share,
       avg((probability - label) ** 2) AS brier_score
FROM scored GROUP BY ALL
"""
