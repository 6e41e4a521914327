"""DuckDB reference SQL for the scoring queries."""

from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    SCORED_CTES,
    SCORED_BY_POLARITY_CTES,
    UTC_MONTH,
    latest_records_sql,
    text_scoring_ctes,
    uniform,
)

COMMENT_PROBABILITIES = f"""
WITH {text_scoring_ctes()}
SELECT id, known_terms, p_pos, p_neg, pos, neg FROM comments LEFT JOIN flags USING (body)
"""

SCORED_COMMENTS = f"""
WITH {SCORED_CTES}
SELECT comment_id, link_id, created_utc, body, author_flair_text, comment_score, submission_id,
    title, submission_score, array_to_string(bag, ' ') AS ngrams, pos, neg
FROM scored JOIN bags USING (body)
"""

FLAGGED_COMMENTS = f"""
WITH {SCORED_BY_POLARITY_CTES}
SELECT comment_id, submission_id, polarity, if(polarity = 'pos', p_pos, p_neg) AS probability
FROM sides WHERE flag = 1
"""

FLAG_EXPLANATIONS = f"""
WITH {text_scoring_ctes()},
mentions AS (
    SELECT id, pos, neg, unnest(list_distinct(bag)) AS term
    FROM {latest_records_sql("comments")} JOIN flags USING (body) JOIN bags USING (body)
), pushes AS (
    SELECT id, term, unnest(['pos', 'neg']) AS polarity,
        unnest([pos * pos_weight, neg * neg_weight]) AS weight
    FROM mentions JOIN model_terms USING (term)
)
SELECT id, polarity,
    row_number() OVER (PARTITION BY id, polarity ORDER BY weight DESC, term)::INTEGER AS place,
    term, weight
FROM pushes WHERE weight > 0
QUALIFY place <= 3
"""

SCORING_FUNNEL = f"""
WITH {text_scoring_ctes()}
SELECT
    CASE WHEN link_id IS NULL OR substr(link_id, 4) NOT IN (SELECT id FROM submissions)
            THEN 'no_submission'
        WHEN body IS NULL THEN 'null_body'
        WHEN contains(body, '/s') THEN 'sarcasm'
        WHEN starts_with(body, '&gt;') THEN 'quote'
        ELSE 'scored' END AS outcome,
    {COUNT_AND_RATES}
FROM comments LEFT JOIN flags USING (body)
GROUP BY outcome
"""

SAMPLED_RATES = f"""
WITH {SCORED_CTES}
SELECT if(grouping(period) = 1, 'all', period) AS month,
    count(*) AS n_comments, count(*) FILTER (drawn) AS n_sampled,
    avg(pos) FILTER (drawn) AS positive, avg(neg) FILTER (drawn) AS negative
FROM (
    SELECT pos, neg, {UTC_MONTH} AS period, {uniform("comment_id", "'sample'")} < 0.02 AS drawn
    FROM scored
)
GROUP BY ROLLUP (period)
"""
