"""DuckDB reference SQL for the text queries."""

from threadmood.queries.shared_sql import (
    CONTRACTION_LIST,
    UTC_MONTH,
    text_processing_ctes,
)

NGRAM_STRING_COLUMNS = """
    array_to_string(unigrams, ' ') AS unigrams,
    array_to_string(bigrams, ' ') AS bigrams,
    array_to_string(trigrams, ' ') AS trigrams"""

LINE_BODIES = """
SELECT line_no, if(json_type(record, '$.body') = 'VARCHAR', record ->> '$.body', NULL) AS body
FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS record FROM comment_lines)
"""

PARSED_TEXT = f"""
WITH {text_processing_ctes()}
SELECT id, array_to_string(tokens, ' ') AS parsed FROM comments LEFT JOIN cleaned USING (body)
"""

COMMENT_NGRAMS = f"""
WITH {text_processing_ctes()}
SELECT id, {NGRAM_STRING_COLUMNS}, len(bag)::INTEGER AS n_terms, list_unique(bag)::INTEGER AS n_distinct
FROM comments LEFT JOIN bags USING (body)
"""

APOSTROPHE_FORMS = rf"""
SELECT form, count(*) AS occurrences, form IN ({CONTRACTION_LIST}) AS kept
FROM (SELECT unnest(regexp_extract_all(body, '\w+''\w+')) AS form FROM comments)
GROUP BY form
"""

CLEAN_CORPUS = rf"""
WITH corpus AS (
    SELECT line_no, regexp_replace(body, '[^\x00-\x7f]', '', 'g') AS body FROM ({LINE_BODIES})
), {text_processing_ctes("SELECT body FROM corpus")}
SELECT line_no, array_to_string(tokens, ' ') AS parsed, {NGRAM_STRING_COLUMNS}
FROM corpus LEFT JOIN bags USING (body)
"""

TERM_OCCURRENCES = f"""
WITH {text_processing_ctes()}
SELECT month, gram_size, unnest(terms) AS term
FROM (
    SELECT {UTC_MONTH} AS month, unnest([1, 2, 3]) AS gram_size,
        unnest([unigrams, bigrams, trigrams]) AS terms
    FROM comments JOIN bags USING (body)
)
"""

VOCABULARY_COVERAGE = f"""
SELECT month, gram_size, count(*) AS occurrences, count(known.term) AS known_occurrences,
    count(DISTINCT used.term) AS distinct_terms, count(DISTINCT known.term) AS known_terms,
    count(known.term) / count(*) AS coverage
FROM ({TERM_OCCURRENCES}) used LEFT JOIN model_terms known ON used.term = known.term
GROUP BY month, gram_size
"""
