"""DuckDB statements of what the jobs in :mod:`wordsway.plans.loading` return."""

from wordsway.plans.inputs_sql import BUCKET, CORPUS, CORPUS_POSTS

LABELLED_POSTS = f"WITH {CORPUS} SELECT * FROM corpus"

CLEANING_COUNTS = """
WITH judged AS (
    SELECT row_id, CASE
        WHEN text IS NULL THEN 'null_text'
        WHEN length(text) = 0 THEN 'empty_text'
        WHEN target = '0' THEN 'negative'
        WHEN target = '4' THEN 'positive'
        WHEN target = '2' THEN 'neutral'
        ELSE 'other_target' END AS outcome
    FROM tweets
)
SELECT outcome, outcome IN ('negative', 'positive') AS kept, count(row_id) AS n
FROM unnest(['null_text', 'empty_text', 'negative', 'positive', 'neutral', 'other_target'])
    AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""

CORPUS_SIZE = f"""
WITH {CORPUS}
SELECT count(*) AS posts,
       count(*) FILTER (label = 0) AS negative_posts,
       count(*) FILTER (label = 1) AS positive_posts
FROM corpus
"""

CORPUS_PREVIEW = f"WITH {CORPUS} SELECT * FROM corpus ORDER BY row_id LIMIT 5"

SPLIT_BY_KEY = (
    f"WITH {CORPUS_POSTS} SELECT row_id, label, {BUCKET} AS bucket, split FROM posts"
)
