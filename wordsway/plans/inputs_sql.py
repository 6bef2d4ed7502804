"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

# DuckDB lower-cases U+0130 to a bare "i"; Unicode's full mapping adds a combining dot.
TOKENS = (
    r"regexp_extract_all(lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))),"
    r" '[a-z0-9_\x{0621}-\x{064A}]+')"
)
BUCKET = "(('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT % 10000)::INT"

CORPUS = """corpus AS (
    SELECT row_id, target, user_name, text, (target = '4')::INT::DOUBLE AS label
    FROM tweets WHERE length(text) > 0 AND target IN ('0', '4')
)"""

CURRENT_FEED = """current_feed AS (
    SELECT * FROM tweet_feed
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY revision DESC) = 1
)"""

# Alternative definitions of the "posts" CTE, which the CTEs below depend on.
ALL_POSTS = "posts AS (SELECT row_id, text FROM tweets)"
CORPUS_POSTS = f"""{CORPUS},
posts AS (
    SELECT *, CASE WHEN {BUCKET} < 7000 THEN 'train' ELSE 'test' END AS split FROM corpus
)"""
FEED_POSTS = (
    f"{CURRENT_FEED}, posts AS (SELECT tweet_id AS row_id, * FROM current_feed)"
)

WORDS = f"words AS (SELECT row_id, unnest({TOKENS}) AS token FROM posts)"

CONTENT_WORDS = f"""{WORDS},
content_words AS (
    SELECT * FROM words w WHERE NOT EXISTS (
        SELECT 1 FROM stop_words s WHERE s.list_name = 'english' AND lower(s.word) = w.token
    )
)"""

VOCABULARY = f"""{CONTENT_WORDS},
vocabulary AS (
    SELECT token,
           (row_number() OVER (ORDER BY count(*) DESC, token) - 1)::INT AS term_index,
           count(*) AS term_count,
           count(DISTINCT row_id) AS doc_freq,
           ln(((SELECT count(*) FROM posts WHERE split = 'train') + 1)
              / (count(DISTINCT row_id) + 1)) AS idf
    FROM content_words JOIN posts USING (row_id)
    WHERE split = 'train'
    GROUP BY token HAVING count(DISTINCT row_id) >= 5
    QUALIFY term_index < 50000
)"""

CONTRIBUTIONS = f"""{WORDS},
contributions_by_model AS (
    SELECT model_name, row_id, token, term_index, tf, idf, coefficient, tf * idf AS tfidf,
           tf * idf * coefficient AS contribution
    FROM (SELECT row_id, token, count(*)::INT AS tf FROM words GROUP BY ALL)
    JOIN saved_terms USING (token)
),
contributions AS (
    SELECT * EXCLUDE (model_name), row_number() OVER (
        PARTITION BY row_id ORDER BY abs(contribution) DESC, term_index
    )::INT AS rank
    FROM contributions_by_model WHERE model_name = 'current'
)"""

SCORED = f"""{CONTRIBUTIONS},
scored AS (
    SELECT posts.*,
           coalesce(known, 0)::INT AS known_tokens,
           coalesce(pushed, 0)
               + (SELECT intercept FROM saved_models WHERE model_name = 'current') AS margin
    FROM posts LEFT JOIN (
        SELECT row_id, count(*) AS known, sum(contribution) AS pushed
        FROM contributions GROUP BY row_id
    ) USING (row_id)
),
predicted AS (
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT::DOUBLE AS prediction
    FROM scored
)"""

EXPLAINED = f"""{SCORED},
explained AS (
    SELECT predicted.*,
           coalesce(up[:5], []) AS top_pos_tokens,
           coalesce(down[:5], []) AS top_neg_tokens,
           coalesce(pairs, []) AS explanations
    FROM predicted LEFT JOIN (
        SELECT row_id,
               list(token ORDER BY rank) FILTER (contribution > 0) AS up,
               list(token ORDER BY rank) FILTER (contribution < 0) AS down,
               list({{'token': token, 'contribution': contribution}} ORDER BY rank) AS pairs
        FROM contributions WHERE rank <= 10 GROUP BY row_id
    ) USING (row_id)
)"""
