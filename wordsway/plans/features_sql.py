"""DuckDB statements of what the jobs in :mod:`wordsway.plans.features` return."""

from wordsway.plans.inputs_sql import (
    CONTENT_WORDS,
    CORPUS_POSTS,
    FEED_POSTS,
    TOKENS,
    VOCABULARY,
)

TOKENIZE_TWEETS = f"SELECT row_id, {TOKENS} AS tokens FROM tweets"

REMOVE_STOP_WORDS = f"""
WITH tokenized AS (
    SELECT row_id, {TOKENS} AS tokens, (
        SELECT coalesce(list(lower(word)), []) FROM stop_words
        WHERE list_name = 'english' AND word IS NOT NULL
    ) AS stop_list
    FROM tweets
),
cleaned AS (
    SELECT *, [t FOR t IN tokens IF NOT list_contains(stop_list, t)] AS tokens_clean FROM tokenized
)
SELECT row_id, tokens_clean, (len(tokens) - len(tokens_clean))::INT AS removed FROM cleaned
"""

FIT_VOCABULARY = f"WITH {CORPUS_POSTS}, {VOCABULARY} SELECT * FROM vocabulary"

TFIDF_FEATURES = f"""
WITH {CORPUS_POSTS}, {VOCABULARY}
SELECT row_id, token, split, term_index, count(*)::INT AS tf, count(*) * idf AS tfidf
FROM content_words JOIN vocabulary USING (token) JOIN posts USING (row_id)
GROUP BY row_id, token, split, term_index, idf
"""

VOCABULARY_COVERAGE = f"""
WITH {CORPUS_POSTS}, {VOCABULARY},
heldout AS (
    SELECT row_id, token, term_index
    FROM posts LEFT JOIN content_words USING (row_id) LEFT JOIN vocabulary USING (token)
    WHERE split = 'test'
),
measured AS (
    SELECT size_limit,
           (SELECT count(*) FROM vocabulary WHERE term_index < size_limit)::INT AS vocabulary_size,
           (SELECT count(token) FROM heldout) AS heldout_tokens,
           (SELECT count(*) FROM heldout WHERE term_index < size_limit) AS covered_tokens,
           (SELECT count(DISTINCT row_id) FROM heldout WHERE term_index < size_limit) AS reached
    FROM unnest([100, 1000, 10000, 50000]) AS limits (size_limit)
)
SELECT * EXCLUDE (reached), covered_tokens / nullif(heldout_tokens, 0) AS coverage,
       (SELECT count(DISTINCT row_id) FROM heldout) - reached AS uncovered_rows
FROM measured
"""

INCREMENTAL_TERM_STATISTICS = f"""
WITH {FEED_POSTS}, {CONTENT_WORDS}
SELECT token, count(*) AS term_count, count(DISTINCT row_id) AS doc_freq,
       ln(((SELECT count(*) FROM posts WHERE length(text) > 0) + 1)
          / (count(DISTINCT row_id) + 1)) AS idf
FROM content_words GROUP BY token
"""

TERM_CLASS_ASSOCIATION = f"""
WITH {CORPUS_POSTS}, {CONTENT_WORDS},
counts AS (
    SELECT token,
           count(DISTINCT row_id) FILTER (label = 1) AS p,
           count(DISTINCT row_id) FILTER (label = 0) AS q,
           (SELECT count(*) FROM posts WHERE label = 1)::HUGEINT AS all_p,
           (SELECT count(*) FROM posts WHERE label = 0)::HUGEINT AS all_q
    FROM content_words JOIN posts USING (row_id) GROUP BY token
)
SELECT token, p AS positive_posts, q AS negative_posts,
       ln(((p + 1) * (all_q + 2)) / ((q + 1) * (all_p + 2))) AS log_ratio,
       coalesce((all_p + all_q) * (p * all_q - q * all_p) ** 2
                / nullif(all_p * all_q * (p + q) * (all_p + all_q - p - q), 0), 0) AS chi_square
FROM counts WHERE p + q >= 5
"""

UNKNOWN_FEED_TERMS = f"""
WITH {FEED_POSTS}, {CONTENT_WORDS}
SELECT token, count(DISTINCT row_id) AS posts, count(*) AS occurrences,
       count(DISTINCT user_name) AS authors, min(posted_at) AS first_posted_at
FROM content_words JOIN posts USING (row_id)
WHERE token NOT IN (SELECT token FROM saved_terms WHERE model_name = 'current')
GROUP BY token HAVING count(DISTINCT row_id) >= 5
"""
