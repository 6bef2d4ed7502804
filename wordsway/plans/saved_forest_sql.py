"""DuckDB statements of what the jobs in :mod:`wordsway.plans.saved_forest` return.

They walk every tree node by node, so they suit small tables only.
"""

from wordsway.plans.inputs_sql import ALL_POSTS, CONTRIBUTIONS, CORPUS_POSTS, SCORED

# Alternative "starts" CTEs, one row per traversal. Each treats its "removed" token as absent.
_BASELINE_ROOTS = """starts AS (
    SELECT row_id, '' AS removed,
           unnest((SELECT list(DISTINCT tree_no) FROM saved_tree_nodes)) AS tree_no
    FROM posts
)"""
_ABLATION_ROOTS = """starts AS (
    SELECT row_id, removed,
           unnest((SELECT list(DISTINCT tree_no) FROM saved_tree_nodes)) AS tree_no
    FROM (
        SELECT row_id, '' AS removed FROM posts
        UNION ALL
        SELECT row_id, token FROM contributions SEMI JOIN saved_tree_nodes USING (token)
    )
)"""

_TREE_TRAVERSAL = """nodes AS (SELECT *, pos_rows / (neg_rows + pos_rows) AS share FROM saved_tree_nodes),
features AS MATERIALIZED (SELECT row_id, token, tfidf FROM contributions),
walks AS (
    SELECT row_id, removed, tree_no, 1 AS node_no FROM starts
    UNION ALL
    SELECT row_id, removed, tree_no,
           CASE WHEN if(nodes.token = removed, 0, coalesce(tfidf, 0)) <= threshold
               THEN 2 * node_no ELSE 2 * node_no + 1 END
    FROM walks JOIN nodes USING (tree_no, node_no) LEFT JOIN features USING (row_id, token)
    WHERE nodes.token IS NOT NULL
),
forest AS (
    SELECT row_id, removed, avg(share) AS probability, (avg(share) > 0.5)::INT AS prediction
    FROM walks JOIN nodes USING (tree_no, node_no) WHERE token IS NULL GROUP BY ALL
)"""

SCORE_SAVED_FOREST = f"""
WITH RECURSIVE {ALL_POSTS}, {CONTRIBUTIONS}, {_BASELINE_ROOTS}, {_TREE_TRAVERSAL}
SELECT row_id, probability, prediction::DOUBLE AS prediction FROM forest
"""

SAVED_FOREST_TOP_TERMS = """
WITH nodes AS (
    SELECT *, 2 * neg_rows::DOUBLE * pos_rows / (neg_rows + pos_rows) AS impurity
    FROM saved_tree_nodes
),
gains AS (
    SELECT n.tree_no, n.token, n.impurity - l.impurity - r.impurity AS gain
    FROM nodes n
    JOIN nodes l ON l.tree_no = n.tree_no AND l.node_no = 2 * n.node_no
    JOIN nodes r ON r.tree_no = n.tree_no AND r.node_no = 2 * n.node_no + 1
    WHERE n.token IS NOT NULL
),
trees AS (SELECT tree_no, sum(gain) AS total FROM gains GROUP BY tree_no HAVING sum(gain) > 0),
importances AS (
    SELECT token, coalesce(sum(gain / total) / (SELECT count(*) FROM trees), 0) AS importance
    FROM saved_terms LEFT JOIN (gains JOIN trees USING (tree_no)) USING (token)
    WHERE model_name = 'current' GROUP BY token
)
SELECT row_number() OVER (ORDER BY importance DESC, token)::INT AS rank, token, importance
FROM importances QUALIFY rank <= 50
"""

FOREST_PATH_EXPLANATIONS = f"""
WITH RECURSIVE {ALL_POSTS}, {CONTRIBUTIONS}, {_BASELINE_ROOTS}, {_TREE_TRAVERSAL}
SELECT w.row_id, parent.token, count(*)::INT AS tests,
       sum(child.share - parent.share) / (SELECT count(DISTINCT tree_no) FROM nodes) AS contribution
FROM walks w
JOIN nodes child ON child.tree_no = w.tree_no AND child.node_no = w.node_no
JOIN nodes parent ON parent.tree_no = w.tree_no AND parent.node_no = w.node_no // 2
JOIN features f ON f.row_id = w.row_id AND f.token = parent.token
GROUP BY w.row_id, parent.token
"""

FOREST_TERM_ABLATION = f"""
WITH RECURSIVE {CORPUS_POSTS}, {CONTRIBUTIONS}, {_ABLATION_ROOTS}, {_TREE_TRAVERSAL},
outcomes AS (
    SELECT cut.removed AS token, label, whole.prediction AS was, cut.prediction AS now
    FROM forest whole JOIN forest cut USING (row_id) JOIN posts USING (row_id)
    WHERE whole.removed = '' AND cut.removed <> ''
)
SELECT token, count(label) AS posts, count(*) FILTER (was <> now) AS flipped_posts,
       count(*) FILTER (was = label) - count(*) FILTER (now = label) AS correct_lost
FROM (SELECT DISTINCT token FROM nodes WHERE token IS NOT NULL) LEFT JOIN outcomes USING (token)
GROUP BY token
"""

LOGISTIC_FOREST_AGREEMENT = f"""
WITH RECURSIVE {CORPUS_POSTS}, {SCORED}, {_BASELINE_ROOTS}, {_TREE_TRAVERSAL},
outcomes AS (
    SELECT row_id, (4 * label + 2 * predicted.prediction + forest.prediction)::INT AS bits
    FROM predicted JOIN forest USING (row_id)
)
SELECT (bits // 4)::INT AS label, (bits // 2 % 2)::INT AS logistic_prediction,
       (bits % 2)::INT AS forest_prediction, count(row_id) AS n
FROM range(8) AS cases (bits) LEFT JOIN outcomes USING (bits)
GROUP BY bits
"""
