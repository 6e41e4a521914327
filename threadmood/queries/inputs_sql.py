"""DuckDB reference SQL for the input table queries."""

from threadmood.queries.shared_sql import (
    EXAMPLES_CTE,
    UTC_DATE,
    UTC_MONTH,
    UTC_WEEK,
    latest_records_sql,
    scorable_comments_sql,
    uniform,
)

LABELLED_EXAMPLES = (
    f"WITH {EXAMPLES_CTE} SELECT id, body, label_text, positive, negative FROM examples"
)

SCORABLE_COMMENTS = f"""
SELECT comment_id, link_id, created_utc, body, author_flair_text, comment_score, submission_id,
    title, submission_score
FROM {scorable_comments_sql()}
"""

SAMPLED_COMMENTS = (
    f"""{SCORABLE_COMMENTS} WHERE {uniform("comment_id", "'sample'")} < 0.02"""
)

EXAMPLE_SPLITS = f"""
WITH {EXAMPLES_CTE}
SELECT id, polarity, {uniform("id", "'split-' || polarity")} < 0.5 AS in_training,
    CASE WHEN in_training THEN floor({uniform("id", "'fold-' || polarity")} * 5)::INTEGER + 1 END
        AS fold
FROM (SELECT DISTINCT id, unnest(['pos', 'neg']) AS polarity FROM examples)
"""

LABEL_AGREEMENT = """
WITH ratings AS (
    SELECT row_number() OVER () AS rating, input_id,
        CASE label_text WHEN '1' THEN 'pos' WHEN '-1' THEN 'neg' ELSE 'neither' END AS class
    FROM hand_labels
), pairs AS (
    SELECT input_id, avg((a.class = b.class)::INTEGER) AS agreement
    FROM ratings a JOIN ratings b USING (input_id)
    WHERE a.rating < b.rating
    GROUP BY input_id
), leaders AS (
    SELECT input_id, class FROM ratings GROUP BY input_id, class
    QUALIFY rank() OVER (PARTITION BY input_id ORDER BY count(*) DESC) = 1
), majorities AS (
    SELECT input_id, CASE WHEN count(*) = 1 THEN min(class) END AS majority
    FROM leaders GROUP BY input_id
)
SELECT input_id, count(*) FILTER (class = 'pos') AS n_pos, count(*) FILTER (class = 'neg') AS n_neg,
    count(*) FILTER (class = 'neither') AS n_neither, majority, agreement
FROM ratings JOIN pairs USING (input_id) JOIN majorities USING (input_id)
GROUP BY input_id, majority, agreement
"""

INPUT_AUDIT = """
WITH wide AS (
    SELECT 'comments' AS table_name, count(*) AS n_rows,
        count(*) - count(body) AS null_body,
        count(*) - count(created_utc) AS null_time,
        count(*) FILTER (created_utc > retrieved_on) AS future_time,
        count(*) - count(DISTINCT id) AS repeated_id,
        count(*) - count(*) FILTER (substr(link_id, 4) IN (SELECT id FROM submissions))
            AS no_submission,
        count(author_flair_text) - count(*) FILTER (author_flair_text IN (FROM us_states))
            AS unknown_flair
    FROM comments
    UNION ALL BY NAME
    SELECT 'submissions' AS table_name, count(*) AS n_rows,
        count(*) - count(title) AS null_title,
        count(*) - count(DISTINCT id) AS repeated_id,
        count(*) - count(*) FILTER (id IN (SELECT substr(link_id, 4) FROM comments)) AS no_comments
    FROM submissions
    UNION ALL BY NAME
    SELECT 'hand_labels' AS table_name, count(*) AS n_rows,
        count(*) - count(*) FILTER (input_id IN (SELECT id FROM comments)) AS no_comment,
        count(input_id) - count(DISTINCT input_id) AS repeated_id,
        count(*) - count(*) FILTER (label_text IN ('1', '0', '-1')) AS odd_label
    FROM hand_labels
)
SELECT table_name, check_name, n_rows, n_failed
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)
"""

STORED_COMMENTS = "SELECT * FROM comments"

COMMENTS_BY_MONTH = f"SELECT *, {UTC_MONTH} AS month FROM comments"

NEWEST_COMMENTS = f"SELECT * FROM {latest_records_sql('comments')}"

RENAMED_COMMENTS = """
SELECT id AS comment_id, body, created_utc, author_flair_text, score AS comment_score, author,
    parent_id, retrieved_on, substr(link_id, 4) AS submission_id
FROM comments
"""

COMMENT_LINKS = """
SELECT id, substr(link_id, 4) AS link_id, substr(parent_id, 4) AS parent_id FROM comments
"""

COMMENT_PERIODS = f"""
SELECT id, {UTC_DATE} AS date, {UTC_WEEK} AS week, {UTC_MONTH} AS month FROM comments
"""

COMMENTS_WITHOUT_SARCASM = "SELECT * FROM comments WHERE NOT contains(body, '/s')"

COMMENTS_WITHOUT_QUOTES = "SELECT * FROM comments WHERE NOT starts_with(body, '&gt;')"

COMMENTS_WITH_SUBMISSIONS = """
SELECT c.id AS comment_id, c.score AS comment_score, s.id AS submission_id, title,
    s.score AS submission_score
FROM comments c JOIN submissions s ON substr(link_id, 4) = s.id
"""

COMMENTS_FROM_STATES = """
SELECT id, author, state_name AS state
FROM comments JOIN us_states ON author_flair_text = state_name
"""

COMMENTS_PER_STATE = """
SELECT state_name, count(id) AS n_comments
FROM us_states LEFT JOIN comments ON author_flair_text = state_name
GROUP BY state_name
"""

LABEL_TARGETS = """
SELECT *, if(label_text = '1', 1, 0) AS positive, if(label_text = '-1', 1, 0) AS negative
FROM hand_labels
"""
