"""DuckDB statements of what the jobs in :mod:`wordsway.plans.saved_logistic` return."""

from wordsway.plans.inputs_sql import (
    ALL_POSTS,
    CONTRIBUTIONS,
    CORPUS_POSTS,
    EXPLAINED,
    FEED_POSTS,
    SCORED,
    TOKENS,
)

_ERRORS = """errors AS (
    SELECT *, CASE prediction WHEN 1 THEN 'false_positive' ELSE 'false_negative' END AS error_kind
    FROM predicted WHERE prediction <> label
)"""
_SUPPORTS_PREDICTION = (
    "CASE prediction WHEN 1 THEN contribution > 0 ELSE contribution < 0 END"
)

SCORE_SAVED_LOGISTIC = f"""
WITH {ALL_POSTS}, {SCORED}
SELECT row_id, known_tokens, margin, probability, prediction FROM predicted
"""

TOKEN_CONTRIBUTIONS = f"""
WITH {ALL_POSTS}, {CONTRIBUTIONS}
SELECT row_id, token, tf, tfidf, contribution, rank FROM contributions
"""

EXPLAIN_ALL_PREDICTIONS = f"""
WITH {CORPUS_POSTS}, {EXPLAINED}
SELECT row_id, text, label, prediction, top_pos_tokens, top_neg_tokens, explanations
FROM explained
"""

EXPLANATION_SAMPLE_EXPORT = (
    f"{EXPLAIN_ALL_PREDICTIONS} ORDER BY md5('42:' || row_id) LIMIT 2000"
)

EXPLANATION_PREVIEW = f"""
WITH {CORPUS_POSTS}, {EXPLAINED}
SELECT row_id, replace(substr(text, 1, 120), chr(10), ' ') AS snippet,
       prediction::INT AS prediction, top_pos_tokens, top_neg_tokens
FROM explained ORDER BY md5('42:' || row_id) LIMIT 5
"""

PREDICTION_FLIP_TERMS = f"""
WITH {CORPUS_POSTS}, {SCORED},
removals AS (
    SELECT row_id, prediction, rank, token,
           margin - sum(contribution) OVER (PARTITION BY row_id ORDER BY rank) AS remaining
    FROM predicted JOIN contributions USING (row_id) WHERE {_SUPPORTS_PREDICTION}
),
first_flip AS (
    SELECT row_id, min(rank) AS last_rank, arg_min(remaining, rank) AS flipped_margin
    FROM removals WHERE (remaining > 0)::INT <> prediction GROUP BY row_id
),
flips AS (
    SELECT row_id, flipped_margin, list(token ORDER BY rank) AS tokens
    FROM removals JOIN first_flip USING (row_id) WHERE rank <= last_rank GROUP BY ALL
)
SELECT row_id, prediction, coalesce(tokens, []) AS flip_tokens, flipped_margin
FROM predicted LEFT JOIN flips USING (row_id)
"""

TERM_CHART_SERIES = """
SELECT 'lr_top_positive_terms' AS report,
       row_number() OVER (ORDER BY coefficient DESC, token)::INT AS rank,
       token, coefficient AS weight
FROM saved_terms WHERE model_name = 'current' QUALIFY rank <= 20
UNION ALL
SELECT 'lr_top_negative_terms', row_number() OVER (ORDER BY coefficient, token)::INT AS rank,
       token, coefficient
FROM saved_terms WHERE model_name = 'current' QUALIFY rank <= 20
"""

_TOTAL_CONTRIBUTION = "sum(tf) * any_value(idf) * any_value(coefficient)"

GLOBAL_TERM_INFLUENCE = f"""
WITH {CORPUS_POSTS}, {CONTRIBUTIONS},
totals AS (
    SELECT token, term_index, count(row_id) AS posts,
           coalesce({_TOTAL_CONTRIBUTION}, 0) AS total_contribution,
           count(*) FILTER (rank <= 10) AS top_ten_posts
    FROM saved_terms LEFT JOIN contributions USING (token, term_index, idf, coefficient)
    WHERE model_name = 'current' GROUP BY ALL
)
SELECT * EXCLUDE (term_index),
       row_number() OVER (ORDER BY abs(total_contribution) DESC, term_index)::INT AS rank
FROM totals
"""

AUTHOR_SENTIMENT = f"""
WITH {CORPUS_POSTS}, {SCORED},
top_tokens AS (
    SELECT user_name AS author, token
    FROM contributions JOIN posts USING (row_id) GROUP BY user_name, token, term_index
    QUALIFY row_number() OVER (
        PARTITION BY user_name ORDER BY abs({_TOTAL_CONTRIBUTION}) DESC, term_index
    ) = 1
)
SELECT user_name, count(*) AS posts,
       count(*) FILTER (label = 1) AS positive_labels,
       count(*) FILTER (prediction = 1) AS positive_predictions,
       avg((label = prediction)::INT) AS accuracy,
       avg(margin) AS mean_margin,
       any_value(token) AS top_token
FROM predicted LEFT JOIN top_tokens ON user_name IS NOT DISTINCT FROM author
GROUP BY user_name
"""

DAILY_SENTIMENT_DRIVERS = f"""
WITH {FEED_POSTS}, {CONTRIBUTIONS},
totals AS (
    SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, token, term_index,
           count(*) AS posts, {_TOTAL_CONTRIBUTION} AS total_contribution
    FROM contributions JOIN posts USING (row_id) WHERE posted_at IS NOT NULL GROUP BY ALL
)
SELECT day, CASE WHEN total_contribution > 0 THEN 'positive' ELSE 'negative' END AS direction,
       row_number() OVER (
           PARTITION BY day, total_contribution > 0
           ORDER BY abs(total_contribution) DESC, term_index
       )::INT AS rank,
       token, posts, total_contribution
FROM totals WHERE total_contribution <> 0 QUALIFY rank <= 10
"""

ACCURACY_BY_TEXT_SLICE = rf"""
WITH {CORPUS_POSTS}, {SCORED},
members AS (
    SELECT 'all' AS slice, * FROM predicted
    UNION ALL SELECT 'negation', * FROM predicted WHERE list_has_any({TOKENS}, ['no', 'nor', 'not'])
    UNION ALL SELECT 'arabic', * FROM predicted WHERE regexp_matches(text, '[\x{{621}}-\x{{64A}}]')
    UNION ALL SELECT 'no_known_tokens', * FROM predicted WHERE known_tokens = 0
    UNION ALL SELECT 'over_ten_known_tokens', * FROM predicted WHERE known_tokens > 10
)
SELECT slice, count(row_id) AS n,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
       avg((label = prediction)::INT) AS accuracy
FROM unnest(['all', 'negation', 'arabic', 'no_known_tokens', 'over_ten_known_tokens'])
    AS slices (slice)
LEFT JOIN members USING (slice)
GROUP BY slice
"""

MISLEADING_TERMS = f"""
WITH {CORPUS_POSTS}, {SCORED}, {_ERRORS},
totals AS (
    SELECT error_kind, token, term_index, count(*) AS posts, abs({_TOTAL_CONTRIBUTION}) AS wrong_push
    FROM errors JOIN contributions USING (row_id) WHERE {_SUPPORTS_PREDICTION} GROUP BY ALL
)
SELECT error_kind,
       row_number() OVER (
           PARTITION BY error_kind ORDER BY wrong_push DESC, term_index
       )::INT AS rank,
       token, posts, wrong_push
FROM totals QUALIFY rank <= 30
"""

CONFIDENT_ERRORS = f"""
WITH {CORPUS_POSTS}, {SCORED}, {_ERRORS},
blame AS (
    SELECT row_id, arg_min(token, rank) AS blamed_token
    FROM errors JOIN contributions USING (row_id) WHERE {_SUPPORTS_PREDICTION} GROUP BY row_id
)
SELECT error_kind,
       row_number() OVER (PARTITION BY error_kind ORDER BY abs(margin) DESC, row_id)::INT AS rank,
       row_id, text, margin, blamed_token
FROM errors LEFT JOIN blame USING (row_id) QUALIFY rank <= 100
"""

EXPLANATION_FIDELITY = f"""
WITH {CORPUS_POSTS}, {SCORED},
shortened AS (
    SELECT top_k, row_id, prediction,
           coalesce(sum(contribution) FILTER (rank <= top_k), 0)
               + (SELECT intercept FROM saved_models WHERE model_name = 'current') AS short_margin,
           sum(abs(contribution)) FILTER (rank <= top_k) AS kept,
           sum(abs(contribution)) AS whole
    FROM (SELECT row_id, prediction, unnest(range(1, 11)) AS top_k FROM predicted)
    LEFT JOIN contributions USING (row_id)
    GROUP BY top_k, row_id, prediction
)
SELECT top_k::INT AS top_k, count(row_id) AS posts,
       count(*) FILTER ((short_margin > 0)::INT = prediction) AS agreeing_posts,
       sum(kept) / nullif(sum(whole), 0) AS covered_share
FROM range(1, 11) AS sizes (top_k) LEFT JOIN shortened USING (top_k)
GROUP BY top_k
"""

MODEL_RELEASE_FLIPS = f"""
WITH {ALL_POSTS}, {CONTRIBUTIONS},
changes AS (
    SELECT row_id, token,
           coalesce(sum(contribution) FILTER (model_name = 'previous'), 0) AS was,
           coalesce(sum(contribution) FILTER (model_name = 'current'), 0) AS now
    FROM contributions_by_model GROUP BY ALL
),
margins AS (
    SELECT row_id,
           coalesce(sum(was), 0) + (
               SELECT intercept FROM saved_models WHERE model_name = 'previous'
           ) AS previous_margin,
           coalesce(sum(now), 0) + (
               SELECT intercept FROM saved_models WHERE model_name = 'current'
           ) AS current_margin
    FROM posts LEFT JOIN changes USING (row_id) GROUP BY row_id
),
movers AS (
    SELECT row_id, token, now - was AS moved FROM changes JOIN margins USING (row_id)
    WHERE CASE WHEN current_margin > 0 THEN now > was ELSE now < was END
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(now - was) DESC, token) = 1
)
SELECT row_id, previous_margin, current_margin,
       (current_margin > 0)::INT::DOUBLE AS current_prediction,
       token AS driver_token, moved AS driver_change
FROM margins LEFT JOIN movers USING (row_id)
WHERE (previous_margin > 0) <> (current_margin > 0)
"""
