"""DuckDB reference SQL for the report queries."""

from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    RATES,
    SCORED_CTES,
    UTC_DATE,
    UTC_MONTH,
    scorable_comments_sql,
    text_scoring_ctes,
)

_BY_DAY = f"SELECT {UTC_DATE} AS date, {RATES} FROM scored GROUP BY 1"
_BY_STATE = f"""
SELECT state_name AS state, {RATES}
FROM scored JOIN us_states ON author_flair_text = state_name GROUP BY 1
"""
_BY_SUBMISSION_SCORE = f"SELECT submission_score, {RATES} FROM scored GROUP BY 1"
_BY_COMMENT_SCORE = f"SELECT comment_score, {RATES} FROM scored GROUP BY 1"
_BY_VALID_DAY = (
    f"SELECT * FROM ({_BY_DAY}) WHERE date IS DISTINCT FROM DATE '2018-12-31'"
)
_MAPPED_STATES = f"""
SELECT * FROM ({_BY_STATE}) WHERE state NOT IN ('District of Columbia', 'Puerto Rico')
"""


def _top_titles_sql(flag_col: str) -> str:
    return f"""
    SELECT title, avg({flag_col}) AS percentage FROM scored GROUP BY title
    ORDER BY percentage DESC, title NULLS LAST LIMIT 10"""


def _color_intensity_sql(value_col: str, low: float, high: float) -> str:
    normalized = (
        f"round(({value_col} - {low}::DOUBLE) / ({high}::DOUBLE - {low}::DOUBLE), 12)"
    )
    return f"1 - sqrt(CASE WHEN {normalized} >= 0 THEN {normalized} END)"


def build_all_reports_sql(
    pos_threshold: float = 0.2,
    neg_threshold: float = 0.25,
    comments: str = "comments",
    submissions: str = "submissions",
) -> str:
    """Build the SQL for all seven reports from the given thresholds and tables or subqueries."""
    return f"""
    WITH reported AS (FROM {comments}), {text_scoring_ctes("SELECT body FROM reported", pos_threshold, neg_threshold)},
    scored AS (FROM {scorable_comments_sql("reported", submissions)} JOIN flags USING (body))
    SELECT 'percentage_value' AS report, NULL::VARCHAR AS item, {RATES}, count(*) AS total_rows
    FROM scored
    UNION ALL SELECT 'time_data', *, NULL FROM ({_BY_DAY})
    UNION ALL SELECT 'state_data', *, NULL FROM ({_BY_STATE})
    UNION ALL SELECT 'submission_score', *, NULL FROM ({_BY_SUBMISSION_SCORE})
    UNION ALL SELECT 'comment_score', *, NULL FROM ({_BY_COMMENT_SCORE})
    UNION ALL SELECT 'top_positive', title, percentage, NULL, NULL FROM ({_top_titles_sql("pos")})
    UNION ALL SELECT 'top_negative', title, NULL, percentage, NULL FROM ({_top_titles_sql("neg")})"""


OVERALL_RATES = f"""
WITH {SCORED_CTES}
SELECT count(*) AS total_rows, count(*) FILTER (pos = 1) AS positive_rows,
    count(*) FILTER (neg = 1) AS negative_rows, {RATES}
FROM scored
"""

RATES_BY_DAY = f"WITH {SCORED_CTES} {_BY_DAY}"
RATES_BY_VALID_DAY = f"WITH {SCORED_CTES} {_BY_VALID_DAY}"
RATES_BY_MONTH = (
    f"WITH {SCORED_CTES} SELECT {UTC_MONTH} AS month, {RATES} FROM scored GROUP BY 1"
)
RATES_BY_STATE = f"WITH {SCORED_CTES} {_BY_STATE}"
RATES_BY_MAPPED_STATE = f"WITH {SCORED_CTES} {_MAPPED_STATES}"
RATES_BY_SUBMISSION_SCORE = f"WITH {SCORED_CTES} {_BY_SUBMISSION_SCORE}"
RATES_BY_COMMENT_SCORE = f"WITH {SCORED_CTES} {_BY_COMMENT_SCORE}"
RATES_BY_TITLE = (
    f"WITH {SCORED_CTES} SELECT title, {COUNT_AND_RATES} FROM scored GROUP BY 1"
)
TOP_POSITIVE_TITLES = f"WITH {SCORED_CTES} {_top_titles_sql('pos')}"
TOP_NEGATIVE_TITLES = f"WITH {SCORED_CTES} {_top_titles_sql('neg')}"
ALL_REPORTS = build_all_reports_sql()
ALL_REPORTS_AT_HALF_THRESHOLD = build_all_reports_sql(0.5, 0.5)

RATES_BY_FLAIR = f"""
WITH {SCORED_CTES}
SELECT author_flair_text, {COUNT_AND_RATES}
FROM scored WHERE author_flair_text IS NOT NULL GROUP BY 1
"""

STATE_MAP_METRICS = f"""
WITH {SCORED_CTES}
SELECT *, negative - positive AS gap, {_color_intensity_sql("positive", 0, 0.1)} AS pos_intensity,
    {_color_intensity_sql("negative", 0.9, 1)} AS neg_intensity,
    {_color_intensity_sql("gap", 0.8, 0.95)} AS gap_intensity
FROM ({_MAPPED_STATES})
"""

FULL_RANGE_MAP_METRICS = f"""
WITH {SCORED_CTES}
SELECT *, negative - positive AS gap, {_color_intensity_sql("positive", 0, 1)} AS pos_intensity,
    {_color_intensity_sql("negative", 0, 1)} AS neg_intensity, {_color_intensity_sql("gap", -1, 1)} AS gap_intensity
FROM ({_MAPPED_STATES})
"""

CHART_POINTS = f"""
WITH {SCORED_CTES},
points AS (
    SELECT 'date' AS chart, date::VARCHAR AS x, positive, negative FROM ({_BY_VALID_DAY})
    UNION ALL SELECT 'submission_score', * FROM ({_BY_SUBMISSION_SCORE})
    UNION ALL SELECT 'comment_score', * FROM ({_BY_COMMENT_SCORE})
)
SELECT chart, x, unnest(['Positive', 'Negative']) AS series, unnest([positive, negative]) AS rate
FROM points
"""
