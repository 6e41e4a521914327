"""DuckDB SQL reference implementations of the analysis queries."""

from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    RATES,
    SCORED_CTES,
    SCORED_BY_POLARITY_CTES,
    UTC_DATE,
    UTC_MONTH,
    UTC_WEEK,
    latest_records_sql,
    scorable_comments_sql,
    text_scoring_ctes,
)

_MOOD_EXPR = "if(pos = 1, if(neg = 1, 'both', 'pos'), if(neg = 1, 'neg', 'neither'))"

_MENTIONS_CTES = f"""{SCORED_CTES},
    mentions AS (
        SELECT term, pos, neg, week, count(*) AS times
        FROM (
            SELECT *, unnest(bag) AS term
            FROM (
                SELECT row_number() OVER () AS row_no, pos, neg, {UTC_WEEK} AS week, bag
                FROM scored JOIN bags USING (body)
            )
        )
        GROUP BY row_no, term, pos, neg, week
    )"""

_THREADS_CTES = f"""RECURSIVE {text_scoring_ctes()},
    nodes AS (
        SELECT id, parent_id, pos, neg FROM {latest_records_sql("comments")} LEFT JOIN flags USING (body)
    ),
    placed AS (
        SELECT id, id AS root_id, 0 AS depth FROM nodes WHERE starts_with(parent_id, 't3_')
        UNION ALL
        SELECT nodes.id, root_id, depth + 1 FROM placed JOIN nodes ON parent_id = 't1_' || placed.id
    )"""

ROLLING_WEEKLY_RATES = f"""
WITH {SCORED_CTES},
dated AS (SELECT {UTC_DATE} AS day, pos, neg FROM scored WHERE day <> DATE '2018-12-31'),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM dated
)
SELECT date, count(*) FILTER (day = date) AS n_comments, count(day) AS n_week, {RATES}
FROM calendar LEFT JOIN dated ON day BETWEEN date - 6 AND date
GROUP BY date
"""

SHIFT_DAYS = f"""
WITH {SCORED_BY_POLARITY_CTES},
days AS (
    SELECT {UTC_DATE} AS date, polarity, count(*) AS n, sum(flag) AS k
    FROM sides WHERE date <> DATE '2018-12-31' GROUP BY ALL
), compared AS (
    SELECT *, sum(n) OVER earlier AS m, sum(k) OVER earlier AS j FROM days
    WINDOW earlier AS (
        PARTITION BY polarity ORDER BY date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT date, polarity, n AS n_comments, k / n AS rate, coalesce(m, 0)::BIGINT AS n_before,
    j / m AS rate_before,
    (rate - rate_before) / sqrt(nullif(p * (1 - p), 0) * (1 / n + 1 / m)) AS z,
    coalesce(abs(round(z, 6)) > 3, false) AS is_shift
FROM (SELECT *, (k + j) / (n + m) AS p FROM compared)
"""

SHIFT_DAY_STORIES = f"""
WITH shifts AS (FROM ({SHIFT_DAYS}) WHERE is_shift), {SCORED_BY_POLARITY_CTES},
stories AS (
    SELECT {UTC_DATE} AS date, polarity, submission_id, count(*) AS n,
        sum(flag)::BIGINT AS n_flagged
    FROM sides GROUP BY ALL
), explained AS (
    SELECT date, polarity, submission_id, title, n AS n_comments, n_flagged,
        rate - rate_before AS day_change,
        (n_flagged - n * rate_before) / shifts.n_comments AS contribution
    FROM stories JOIN shifts USING (date, polarity)
    JOIN {latest_records_sql("submissions")} ON id = submission_id
)
SELECT *, row_number() OVER (
    PARTITION BY date, polarity
    ORDER BY round(contribution, 12) * if(day_change > 0, -1, 1), submission_id
)::INTEGER AS place
FROM explained
"""

STATE_MONTH_TOTALS = f"""
WITH {SCORED_CTES}
SELECT if(grouping(state_name) = 1, 'all', state_name) AS state,
    if(grouping(period) = 1, 'all', period) AS month, {COUNT_AND_RATES},
    sqrt(positive * (1 - positive) / n_comments) AS positive_error,
    sqrt(negative * (1 - negative) / n_comments) AS negative_error
FROM (SELECT *, {UTC_MONTH} AS period FROM scored) JOIN us_states ON author_flair_text = state_name
GROUP BY CUBE (state_name, period)
HAVING count(*) > 0
"""

AUTHOR_WEIGHTED_STATE_RATES = f"""
WITH {SCORED_CTES},
authors AS (
    SELECT state_name AS state, count(*) AS n, avg(pos) AS pos, avg(neg) AS neg
    FROM scored JOIN us_states ON author_flair_text = state_name
    WHERE author <> '[deleted]'
    GROUP BY state_name, author
)
SELECT state, sum(n)::BIGINT AS n_comments, count(*) AS n_authors, {RATES},
    max(n) / sum(n) AS top_author_share
FROM authors GROUP BY state
"""

SCORE_CORRELATIONS = f"""
WITH {SCORED_BY_POLARITY_CTES},
points AS (
    SELECT polarity, flag, unnest(['comment_score', 'submission_score']) AS score_kind,
        unnest([comment_score, submission_score]) AS score
    FROM sides
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY score_kind, polarity ORDER BY score)
            + (count(*) OVER (PARTITION BY score_kind, polarity, score) - 1) / 2 AS score_rank,
        rank() OVER (PARTITION BY score_kind, polarity ORDER BY flag)
            + (count(*) OVER (PARTITION BY score_kind, polarity, flag) - 1) / 2 AS flag_rank
    FROM points WHERE score IS NOT NULL
), wanted AS (
    SELECT *, unnest(['pos', 'neg']) AS polarity
    FROM (SELECT unnest(['comment_score', 'submission_score']) AS score_kind)
)
SELECT score_kind, polarity, count(score) AS n_comments,
    nullif(corr(score, flag), 'NaN') AS pearson,
    nullif(corr(score_rank, flag_rank), 'NaN') AS spearman
FROM wanted LEFT JOIN ranked USING (score_kind, polarity)
GROUP BY score_kind, polarity
"""

SCORE_PERCENTILES = f"""
WITH {SCORED_CTES}
SELECT pos, neg, pct, len(scores) AS n_comments,
    scores[(len(scores) * pct + 99) // 100] AS comment_score
FROM (
    SELECT pos, neg, list(comment_score ORDER BY comment_score) AS scores,
        unnest([5, 25, 50, 75, 95, 99]) AS pct
    FROM scored WHERE comment_score IS NOT NULL GROUP BY pos, neg
)
"""

TOP_STORIES_BY_MONTH = f"""
WITH {text_scoring_ctes()},
stories AS (
    SELECT {UTC_MONTH} AS month, submission_id, title, count(*) AS n_comments,
        unnest(['pos', 'neg']) AS polarity, unnest([avg(pos), avg(neg)]) AS rate
    FROM {scorable_comments_sql(latest_records_sql("comments"), latest_records_sql("submissions"))} JOIN flags USING (body)
    WHERE created_utc IS NOT NULL
    GROUP BY month, submission_id, title
    HAVING count(*) >= 5
)
SELECT month, polarity,
    row_number() OVER (
        PARTITION BY month, polarity ORDER BY rate DESC, n_comments DESC, submission_id
    )::INTEGER AS place,
    submission_id, title, n_comments, rate
FROM stories
QUALIFY place <= 10
"""

RATES_BY_TITLE_TONE = f"""
WITH {text_scoring_ctes("SELECT body FROM comments UNION ALL SELECT title FROM submissions")},
tones AS (SELECT body AS title, pos AS title_pos, neg AS title_neg FROM flags)
SELECT title_pos, title_neg, count(DISTINCT submission_id) AS n_submissions, {COUNT_AND_RATES}
FROM {scorable_comments_sql()} JOIN flags USING (body) LEFT JOIN tones USING (title)
GROUP BY title_pos, title_neg
"""

TERM_RATES = f"""
WITH {_MENTIONS_CTES}
SELECT term, count(*) AS n_comments, sum(times)::BIGINT AS occurrences, {RATES}
FROM mentions WHERE term <> '' GROUP BY term HAVING count(*) >= 10
"""

TRENDING_TERMS = f"""
WITH {_MENTIONS_CTES},
weekly AS (SELECT week, term, {COUNT_AND_RATES} FROM mentions WHERE term <> '' GROUP BY week, term),
grown AS (
    SELECT now.*, coalesce(prior.n_comments, 0) AS n_before,
        (now.n_comments + 1) / (n_before + 1) AS growth
    FROM weekly now LEFT JOIN weekly prior ON prior.term = now.term AND prior.week = now.week - 7
    WHERE now.n_comments >= 5 AND now.week - 7 IN (SELECT {UTC_WEEK} FROM scored)
)
SELECT week,
    row_number() OVER (PARTITION BY week ORDER BY growth DESC, n_comments DESC, term)::INTEGER
        AS place,
    term, n_comments, n_before, growth, positive, negative
FROM grown
QUALIFY place <= 20
"""

REPLY_MOOD_PAIRS = f"""
WITH {text_scoring_ctes()},
moods AS (
    SELECT id, parent_id, {_MOOD_EXPR} AS mood
    FROM {latest_records_sql("comments")} JOIN flags USING (body)
)
SELECT parent.mood AS parent_mood, reply.mood AS reply_mood, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY parent.mood) AS share
FROM moods reply JOIN moods parent ON reply.parent_id = 't1_' || parent.id
GROUP BY parent.mood, reply.mood
"""

RATES_BY_REPLY_DEPTH = f"""
WITH {_THREADS_CTES}
SELECT depth, {COUNT_AND_RATES} FROM nodes LEFT JOIN placed USING (id) GROUP BY depth
"""

BRANCH_RATES = f"""
WITH {_THREADS_CTES},
roots AS (SELECT id AS root_id, pos AS root_pos, neg AS root_neg FROM nodes)
SELECT root_id, root_pos, root_neg, count(*) AS n_replies, max(depth) AS max_depth, {RATES}
FROM nodes JOIN placed USING (id) JOIN roots USING (root_id)
WHERE depth > 0
GROUP BY root_id, root_pos, root_neg
"""

SUREST_TITLES = f"""
WITH {SCORED_BY_POLARITY_CTES},
titles AS (
    SELECT polarity, title, count(*) AS n, avg(flag) AS p, 1.96::DOUBLE AS z,
        z * sqrt((p * (1 - p) + z * z / 4 / n) / n) AS margin,
        round((p + z * z / 2 / n - margin) / (1 + z * z / n), 9) AS lower_bound
    FROM sides GROUP BY polarity, title
)
SELECT polarity,
    row_number() OVER (PARTITION BY polarity ORDER BY lower_bound DESC, title NULLS LAST)::INTEGER
        AS place,
    title, n AS n_comments, p AS rate, lower_bound
FROM titles
QUALIFY place <= 10
"""

RATES_BY_THREAD_AGE = f"""
WITH {text_scoring_ctes()},
posts AS (SELECT id AS submission_id, created_utc AS posted FROM {latest_records_sql("submissions")}),
aged AS (
    SELECT (created_utc - posted) / 3600 AS hours, pos, neg
    FROM {scorable_comments_sql(submissions=latest_records_sql("submissions"))}
    JOIN flags USING (body) JOIN posts USING (submission_id)
)
SELECT CASE WHEN hours >= 1 THEN pow(2, floor(log2(hours)))::BIGINT WHEN hours >= 0 THEN 0 END
        AS from_hour,
    {COUNT_AND_RATES}
FROM aged GROUP BY from_hour
"""

EDIT_MOOD_CHANGES = f"""
WITH {text_scoring_ctes()},
moods AS (SELECT body, {_MOOD_EXPR} AS mood FROM flags),
versions AS (SELECT list(body ORDER BY retrieved_on) AS bodies FROM comments GROUP BY id)
SELECT earlier.mood AS first_mood, later.mood AS last_mood, count(*) AS n_comments
FROM versions
LEFT JOIN moods earlier ON earlier.body = bodies[1]
LEFT JOIN moods later ON later.body = bodies[-1]
WHERE bodies[1] IS DISTINCT FROM bodies[-1]
GROUP BY ALL
"""
