"""DuckDB reference SQL for the streaming jobs' output once all input has been processed."""

from threadmood.queries.deliveries_sql import COMMENT_RECORDS
from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    EVALUATION_CTES,
    SCORED_CTES,
    SCORED_BY_POLARITY_CTES,
    UTC_DATE,
    latest_records_sql,
    text_scoring_ctes,
)

DISTINCT_COMMENT_RECORDS = f"""
SELECT DISTINCT * EXCLUDE (line_no, accepted) FROM ({COMMENT_RECORDS}) WHERE accepted
"""

LATEST_COMMENT_FLAGS = f"""
WITH {text_scoring_ctes()},
fetches AS (SELECT id, count(DISTINCT retrieved_on) AS n_fetches FROM comments GROUP BY id)
SELECT id, retrieved_on, score, pos, neg, n_fetches
FROM {latest_records_sql("comments")} JOIN fetches USING (id) LEFT JOIN flags USING (body)
"""

SCORED_ROWS = f"""
WITH {SCORED_CTES}
SELECT comment_id, submission_id, created_utc, author_flair_text, comment_score, title,
    submission_score, pos, neg
FROM scored
"""

DAILY_RATES = f"WITH {SCORED_CTES} SELECT {UTC_DATE} AS date, {COUNT_AND_RATES} FROM scored GROUP BY 1"

STATE_WINDOWS = f"""
WITH {SCORED_CTES}
SELECT state_name AS state, {UTC_DATE} - age AS window_start, {COUNT_AND_RATES}
FROM (SELECT *, unnest(range(7))::INTEGER AS age FROM scored WHERE created_utc IS NOT NULL)
JOIN us_states ON author_flair_text = state_name
GROUP BY 1, 2
"""

TOP_TITLES = f"""
WITH {SCORED_BY_POLARITY_CTES}
SELECT polarity,
    row_number() OVER (
        PARTITION BY polarity ORDER BY avg(flag) DESC, count(*) DESC, title NULLS LAST
    )::INTEGER AS place,
    title, count(*) AS n_comments, avg(flag) AS rate
FROM sides
GROUP BY polarity, title
HAVING count(*) >= 5
QUALIFY place <= 10
"""

THREAD_SESSIONS = f"""
WITH {SCORED_CTES},
gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY submission_id ORDER BY created_utc)
        AS gap
    FROM scored WHERE created_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY submission_id ORDER BY created_utc)
        AS burst
    FROM gaps
)
SELECT submission_id, min(created_utc) AS first_utc, max(created_utc) AS last_utc, {COUNT_AND_RATES}
FROM numbered GROUP BY submission_id, burst
"""

CONFUSION_MATRIX = f"""
WITH {EVALUATION_CTES}
SELECT polarity, count(*) FILTER (flag = 1 AND label = 1) AS tp,
    count(*) FILTER (flag = 1 AND label = 0) AS fp, count(*) FILTER (flag = 0 AND label = 1) AS fn,
    count(*) FILTER (flag = 0 AND label = 0) AS tn
FROM polarities LEFT JOIN judged USING (polarity)
GROUP BY polarity
"""
