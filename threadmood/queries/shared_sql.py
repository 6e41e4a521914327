"""Shared DuckDB SQL fragments for text cleaning, scoring and joins."""

from threadmood.functions.text import CONTRACTIONS

CONTRACTION_LIST = ", ".join(
    "'" + word.replace("'", "''") + "'" for word in CONTRACTIONS
)
_CONTRACTION_PATTERN = "|".join(CONTRACTIONS).replace("'", "''")
_SYMBOL_PATTERN = r"[^\w.,;:!? ''-]"

UTC_DATE = "(DATE '1970-01-01' + (created_utc // 86400)::INTEGER)"
UTC_MONTH = f"strftime({UTC_DATE}, '%Y-%m')"
UTC_WEEK = f"date_trunc('week', {UTC_DATE})::DATE"
RATES = "avg(pos) AS positive, avg(neg) AS negative"
COUNT_AND_RATES = f"count(*) AS n_comments, {RATES}"


def uniform(key: str, salt: str) -> str:
    """Return SQL matching `functions.draws.uniform` with seed 0. Arguments are SQL expressions."""
    return f"(('0x' || md5({salt} || ':0:' || {key})[:8])::BIGINT / 4294967296)"


def latest_records_sql(table: str) -> str:
    """Return a subquery that deduplicates by id, keeping the most recently retrieved row."""
    row_number = "row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC)"
    return f"(FROM {table} QUALIFY {row_number} = 1)"


def text_processing_ctes(source_sql: str = "SELECT body FROM comments") -> str:
    """Return the `cleaned` and `bags` CTEs, one row per distinct non-null source `body`."""
    return rf"""
    cleaned AS (
        SELECT body,
            trim(regexp_replace(body, '[\t-\r\x1c-\x1f\x85\p{{Z}}]+', ' ', 'g'), ' ') AS spaced,
            regexp_replace(regexp_replace(spaced, 'http[^ ]+', '', 'g'), 'www\.[^ ]+', '', 'g')
                AS unlinked,
            regexp_replace(unlinked, '(\w{_SYMBOL_PATTERN}\w+ )|{_SYMBOL_PATTERN}', '\1', 'g') AS plain,
            regexp_replace(
                regexp_replace(plain, '(^| )[-''](\w)', '\1\2', 'g'), '(\w)[-''] ', '\1 ', 'g'
            ) AS trimmed,
            regexp_replace(trimmed, '\b(?:({_CONTRACTION_PATTERN})\b|(\w+)''(\w+))', '\1\2\3', 'g')
                AS contracted,
            regexp_replace(
                replace(replace(contracted, ' tis ', ' ''tis '), ' ol ', ' ''ol '),
                '^(tis|ol) ', '''\1 '
            ) AS elided,
            regexp_extract_all(lower(elided), '[^ .,;:!?]+|[.,;:!?]') AS tokens
        FROM (SELECT DISTINCT body FROM ({source_sql}) WHERE body IS NOT NULL)
    ),
    grams AS (
        SELECT body, tokens,
            [CASE WHEN NOT contains('.,;:!?', t) THEN t END FOR t IN tokens] AS w
        FROM cleaned
    ),
    lists AS (
        SELECT body, tokens,
            [t FOR t IN w IF t IS NOT NULL] AS unigrams,
            [t FOR t IN [p[1] || '_' || p[2] FOR p IN list_zip(w, w[2:])] IF t IS NOT NULL]
                AS bigrams,
            [t FOR t IN [p[1] || '_' || p[2] || '_' || p[3] FOR p IN list_zip(w, w[2:], w[3:])]
                IF t IS NOT NULL] AS trigrams
        FROM grams
    ),
    bags AS (
        SELECT *, flatten([if(len(l) = 0, [''], l) FOR l IN [unigrams, bigrams, trigrams]]) AS bag
        FROM lists
    )"""


def text_scoring_ctes(
    source_sql: str = "SELECT body FROM comments",
    pos_threshold: float = 0.2,
    neg_threshold: float = 0.25,
) -> str:
    """Extend `text_processing_ctes` with a `flags` CTE of probabilities and flags per body."""
    return f"""{text_processing_ctes(source_sql)},
    scores AS (
        SELECT body, count(pos_weight)::INTEGER AS known_terms,
            (SELECT pos_intercept FROM model_intercepts) + coalesce(sum(pos_weight), 0) AS z_pos,
            (SELECT neg_intercept FROM model_intercepts) + coalesce(sum(neg_weight), 0) AS z_neg
        FROM (SELECT body, unnest(list_distinct(bag)) AS term FROM bags)
        LEFT JOIN model_terms USING (term)
        GROUP BY body
    ),
    flags AS (
        SELECT body, known_terms, 1 / (1 + exp(-z_pos)) AS p_pos, 1 / (1 + exp(-z_neg)) AS p_neg,
            (p_pos > {pos_threshold}::DOUBLE)::INTEGER AS pos, (p_neg > {neg_threshold}::DOUBLE)::INTEGER AS neg
        FROM scores
    )"""


def scorable_comments_sql(
    comments: str = "comments", submissions: str = "submissions"
) -> str:
    """Return a subquery that joins comments to submissions, excluding sarcasm and quotes."""
    return f"""(
        SELECT c.* EXCLUDE (id, link_id, score), c.id AS comment_id, s.id AS link_id,
            c.score AS comment_score, s.id AS submission_id, s.title, s.score AS submission_score
        FROM {comments} c JOIN {submissions} s ON substr(c.link_id, 4) = s.id
        WHERE NOT contains(body, '/s') AND NOT starts_with(body, '&gt;')
    )"""


EXAMPLES_CTE = """
    examples AS (
        SELECT comments.*, label_text,
            (label_text IS NOT DISTINCT FROM '1')::INTEGER AS positive,
            (label_text IS NOT DISTINCT FROM '-1')::INTEGER AS negative
        FROM comments JOIN hand_labels ON id = input_id
        WHERE body IS NOT NULL
    )"""

SCORED_CTES = f"{text_scoring_ctes()}, scored AS (FROM {scorable_comments_sql()} JOIN flags USING (body))"

SCORED_BY_POLARITY_CTES = f"""{SCORED_CTES},
    sides AS (
        SELECT *, 'pos' AS polarity, pos AS flag FROM scored
        UNION ALL SELECT *, 'neg', neg FROM scored
    )"""

EVALUATION_CTES = f"""{SCORED_BY_POLARITY_CTES}, {EXAMPLES_CTE},
    polarities AS (SELECT unnest(['pos', 'neg']) AS polarity),
    judged AS (
        SELECT {UTC_MONTH} AS month, unnest(['pos', 'neg']) AS polarity,
            unnest([positive, negative]) AS label, unnest([pos, neg]) AS flag,
            round(unnest([p_pos, p_neg]), 9) AS probability
        FROM examples JOIN flags USING (body)
    )"""
