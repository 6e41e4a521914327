"""DuckDB reference SQL for the model quality queries."""

from threadmood.queries.shared_sql import (
    EXAMPLES_CTE,
    EVALUATION_CTES,
    UTC_MONTH,
    text_processing_ctes,
)

_RANK_SUM_AUC = """
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0)"""


def _with_mean_ranks(partition_cols: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_cols} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {partition_cols}, probability) - 1) / 2 AS mean_rank
        FROM judged
    )"""


AREAS_UNDER_ROC = f"""
WITH {EVALUATION_CTES}
SELECT polarity, count(*) FILTER (label = 1) AS n_ones, count(*) FILTER (label = 0) AS n_zeros,
    {_RANK_SUM_AUC} AS auc
FROM polarities LEFT JOIN {_with_mean_ranks("polarity")} USING (polarity)
GROUP BY polarity
"""

ROC_POINTS = f"""
WITH {EVALUATION_CTES}
SELECT DISTINCT polarity, dense_rank() OVER downwards AS point, probability AS threshold,
    (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp,
    tp / nullif(sum(label) OVER whole, 0) AS tpr, fp / nullif(sum(1 - label) OVER whole, 0) AS fpr
FROM judged
WINDOW whole AS (PARTITION BY polarity),
    downwards AS (PARTITION BY polarity ORDER BY probability DESC)
"""

CUTOFF_ERRORS = f"""
WITH {EVALUATION_CTES},
errors AS (
    SELECT polarity, cutoff_pct,
        count(*) FILTER (probability > cutoff_pct / 100 AND label = 1) AS tp,
        count(*) FILTER (probability > cutoff_pct / 100 AND label = 0) AS fp,
        count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
        tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT polarity, unnest(range(1, 100))::INTEGER AS cutoff_pct FROM polarities)
    LEFT JOIN judged USING (polarity)
    GROUP BY polarity, cutoff_pct
)
SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY f1 DESC NULLS LAST, cutoff_pct) = 1
    AS is_best
FROM errors
"""

CALIBRATION_BINS = f"""
WITH {EVALUATION_CTES}
SELECT polarity, least(floor(probability * 20), 19)::INTEGER AS bin, count(*) AS n_examples,
    avg(probability) AS mean_probability, avg(label) AS observed_rate,
    avg(pow(probability - label, 2)) AS brier
FROM judged GROUP BY polarity, bin
"""

QUALITY_BY_MONTH = f"""
WITH {EVALUATION_CTES}
SELECT polarity, month, count(*) AS n_examples, avg(label) FILTER (flag = 1) AS "precision",
    avg(flag) FILTER (label = 1) AS recall, {_RANK_SUM_AUC} AS auc
FROM {_with_mean_ranks("polarity, month")}
GROUP BY polarity, month
"""

CORRECTED_MONTHLY_RATES = f"""
WITH {EVALUATION_CTES},
errors AS (
    SELECT polarity, avg(flag) FILTER (label = 1) AS tpr, avg(flag) FILTER (label = 0) AS fpr
    FROM judged GROUP BY polarity
), months AS (
    SELECT polarity, {UTC_MONTH} AS month, count(*) AS n_comments, avg(flag) AS flag_rate
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN tpr > fpr THEN least(greatest((flag_rate - fpr) / (tpr - fpr), 0), 1) END
    AS corrected_rate
FROM months LEFT JOIN errors USING (polarity)
"""

TERM_LABEL_ASSOCIATION = f"""
WITH {text_processing_ctes()}, {EXAMPLES_CTE},
sides AS (
    SELECT body, unnest(['pos', 'neg']) AS polarity, unnest([positive, negative])::DOUBLE AS label
    FROM examples
), totals AS (
    SELECT polarity, sum(label) AS ones, sum(1 - label) AS zeros FROM sides GROUP BY polarity
), cells AS (
    SELECT term, polarity, sum(label) AS a, sum(1 - label) AS b, ones - a AS c, zeros - b AS d
    FROM (
        SELECT polarity, label, unnest(list_distinct(bag)) AS term FROM sides JOIN bags USING (body)
    )
    JOIN totals USING (polarity)
    GROUP BY term, polarity, ones, zeros
    HAVING count(*) >= 5
)
SELECT term, polarity, (a + b)::BIGINT AS n_with_term, a::BIGINT AS n_ones,
    (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
        AS chi_square,
    (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)) AS odds_ratio
FROM cells
"""
