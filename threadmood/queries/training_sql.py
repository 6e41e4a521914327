"""DuckDB SQL reference queries for the training steps that do not fit a model."""

from threadmood.queries.shared_sql import EXAMPLES_CTE, text_processing_ctes

_VOCABULARY_CTES = f"""{text_processing_ctes()}, {EXAMPLES_CTE},
    numbered AS (SELECT row_number() OVER () AS example, * FROM examples JOIN bags USING (body)),
    uses AS (SELECT example, unnest(bag) AS term FROM numbered),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
            count(*) AS occurrences, count(DISTINCT example) AS n_examples
        FROM uses GROUP BY term
        QUALIFY term_index < 262144
    )"""

VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

TRAINING_SETS = f"""
WITH {_VOCABULARY_CTES},
vectors AS (
    SELECT example, list(DISTINCT term_index ORDER BY term_index) AS ones
    FROM uses JOIN vocabulary USING (term) GROUP BY example
)
SELECT id, unnest(['pos', 'neg']) AS polarity, unnest([positive, negative]) AS label,
    (SELECT count(*)::INTEGER FROM vocabulary) AS vector_size,
    coalesce(len(ones), 0)::INTEGER AS n_features,
    coalesce(array_to_string(ones, ','), '') AS features
FROM numbered LEFT JOIN vectors USING (example)
"""
