"""DuckDB statements of what the jobs in :mod:`wordsway.plans.studies` return."""

from wordsway.plans.inputs_sql import CORPUS_POSTS, VOCABULARY

SENTIMENT_STUDY_RESTART = f"""
WITH {CORPUS_POSTS}, {VOCABULARY}
SELECT 'evaluation_results' AS output_name, 2::BIGINT AS row_count
UNION ALL SELECT 'confusion_matrices', 8
UNION ALL SELECT 'lr_top_positive_terms', least(count(*), 30) FROM vocabulary
UNION ALL SELECT 'lr_top_negative_terms', least(count(*), 30) FROM vocabulary
UNION ALL SELECT 'rf_top_features', least(count(*), 50) FROM vocabulary
UNION ALL SELECT 'predictions', 2 * count(*) FROM posts WHERE split = 'test'
UNION ALL SELECT 'explanations', least(count(*), 2000) FROM posts WHERE split = 'test'
"""
