"""DuckDB SQL reference queries for the individual text cleaning steps."""

from threadmood.queries.shared_sql import text_processing_ctes
from threadmood.queries.text_sql import NGRAM_STRING_COLUMNS


def _comment_text_sql(text_expr: str, source_cte: str = "cleaned") -> str:
    return f"""
    WITH {text_processing_ctes()}
    SELECT id, {text_expr} AS text FROM comments LEFT JOIN {source_cte} USING (body)"""


COLLAPSED_WHITESPACE = _comment_text_sql("spaced")
WITHOUT_LINKS = _comment_text_sql("unlinked")
WITHOUT_SYMBOLS = _comment_text_sql("plain")
TRIMMED_WORD_EDGES = _comment_text_sql("trimmed")
ONLY_LISTED_CONTRACTIONS = _comment_text_sql("contracted")
MARKED_ELISIONS = _comment_text_sql("elided")
LOWER_CASE = _comment_text_sql("lower(elided)")
RAW_TOKENS = _comment_text_sql(
    "array_to_string(regexp_extract_all(spaced, '[^ .,;:!?]+|[.,;:!?]'), ' ')"
)
UNIGRAMS = _comment_text_sql("array_to_string(unigrams, ' ')", "bags")
BIGRAMS = _comment_text_sql("array_to_string(bigrams, ' ')", "bags")
TRIGRAMS = _comment_text_sql("array_to_string(trigrams, ' ')", "bags")
TERM_BAGS = _comment_text_sql("array_to_string(bag, ' ')", "bags")

SANITIZED = f"""
WITH {text_processing_ctes()}
SELECT id, array_to_string(tokens, ' ') AS parsed, {NGRAM_STRING_COLUMNS}
FROM comments LEFT JOIN bags USING (body)
"""

ASCII_ONLY = (
    r"SELECT id, regexp_replace(body, '[^\x00-\x7f]', '', 'g') AS text FROM comments"
)
