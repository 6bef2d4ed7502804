"""DuckDB statements of what the jobs in :mod:`wordsway.plans.backfills` return."""

from wordsway.plans.inputs_sql import EXPLAINED, FEED_POSTS, SCORED

STREAM_EXPLAIN_FEED = f"""
WITH posts AS (
    SELECT DISTINCT tweet_id || '/' || revision AS row_id, tweet_id, revision, text
    FROM tweet_feed WHERE length(text) > 0
), {EXPLAINED}
SELECT tweet_id, revision, probability, prediction, top_pos_tokens, top_neg_tokens FROM explained
"""

STREAM_PREDICTION_UPSERT = f"""
WITH {FEED_POSTS}, {SCORED}
SELECT tweet_id, revision, user_name, received_at, margin, prediction FROM predicted
"""

STREAM_HOURLY_SENTIMENT = f"""
WITH posts AS (
    SELECT DISTINCT tweet_id AS row_id, * FROM tweet_feed
    WHERE revision = 1 AND posted_at IS NOT NULL
), {SCORED}
SELECT to_timestamp(floor(epoch(posted_at) / 3600) * 3600) AS hour_start, count(*) AS posts,
       count(*) FILTER (prediction = 1) AS positive_posts, avg(margin) AS mean_margin,
       count(*) FILTER (received_at > posted_at + INTERVAL 1 HOUR) AS late_posts
FROM predicted GROUP BY ALL
"""

STREAM_RUNNING_METRICS = """
WITH cells AS (
    SELECT run_id,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) - tn - fp - fn - tp AS skipped
    FROM prediction_log GROUP BY run_id
)
SELECT *, (tn + tp) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       (coalesce((tn + fp) * 2 * tn / nullif(2 * tn + fp + fn, 0), 0)
        + coalesce((tp + fn) * 2 * tp / nullif(2 * tp + fp + fn, 0), 0))
           / nullif(tn + fp + fn + tp, 0) AS f1
FROM cells
"""
