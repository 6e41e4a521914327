"""DuckDB SQL reference implementations of the delivery queries."""

from pyspark.sql.types import LongType, StructType

from threadmood.queries.reports_sql import build_all_reports_sql
from threadmood.queries.shared_sql import (
    COUNT_AND_RATES,
    RATES,
    UTC_DATE,
    scorable_comments_sql,
    text_scoring_ctes,
)
from threadmood.sources import schemas

_JSON_OBJECT_EXPR = "CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END"
_RECENCY_ORDER = "retrieved_on DESC NULLS LAST, delivery DESC NULLS LAST, line_no DESC"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|(?:[^",][^,]*)?)'


def _parsed_lines_sql(table: str, schema: StructType) -> str:
    integer_columns = [field.name for field in schema if field.dataType == LongType()]
    type_checks = "".join(
        f"""
            AND ((record ->> '{name}') IS NULL OR json_type(record, '{name}') LIKE '%BIGINT'
                AND try_cast(record ->> '{name}' AS BIGINT) IS NOT NULL)"""
        for name in integer_columns
    )
    casts = {
        name: "::BIGINT" if name in integer_columns else "" for name in schema.names
    }
    select_list = ", ".join(
        f"(if(accepted, record, NULL) ->> '{name}'){cast} AS {name}"
        for name, cast in casts.items()
    )
    return f"""(
        SELECT line_no, delivery, accepted, {select_list}
        FROM (
            SELECT *, (record ->> 'id') IS NOT NULL {type_checks} AS accepted
            FROM (SELECT *, {_JSON_OBJECT_EXPR} AS record FROM {table})
        )
    )"""


def _merge_candidates_sql(base_table: str, parsed_lines_sql: str) -> str:
    accepted_sql = f"SELECT * EXCLUDE (accepted) FROM {parsed_lines_sql} WHERE accepted"
    return f"(FROM {base_table} UNION ALL BY NAME {accepted_sql})"


_COMMENT_LINES = _parsed_lines_sql("comment_lines", schemas.COMMENTS)
_SUBMISSION_LINES = _parsed_lines_sql("submission_lines", schemas.SUBMISSIONS)

_LABEL_LINES = f"""(
    SELECT line_no, delivery, status,
        if(status = 'ok', fields[1], NULL) AS input_id,
        if(status = 'ok', fields[2], NULL) AS label_text
    FROM (
        SELECT *,
            CASE WHEN line IN ('', 'input_id,label_text') THEN 'skipped'
                WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') THEN 'ok'
                ELSE 'rejected' END AS status,
            [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN [
                regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 1),
                regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 2)
            ]] AS fields
        FROM label_lines
    )
)"""

DUMP_FIELDS = rf"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source, delivery) AS n_objects
    FROM (
        SELECT 'comment_lines' AS source, line_no, delivery, {_JSON_OBJECT_EXPR} AS record FROM comment_lines
        UNION ALL SELECT 'submission_lines', line_no, delivery, {_JSON_OBJECT_EXPR} FROM submission_lines
    )
    WHERE record IS NOT NULL
), fields AS (
    SELECT source, delivery, line_no, n_objects, unnest(json_keys(record)) AS field,
        unnest(json_extract(record, '$.*')) AS value,
        generate_subscripts(json_keys(record), 1) AS place
    FROM objects
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS json_type
    FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY source, line_no, field)
)
SELECT source, delivery, field, json_type, count(*) AS n_lines, n_objects FROM typed GROUP BY ALL
"""

COMMENT_RECORDS = f"SELECT * EXCLUDE (delivery) FROM {_COMMENT_LINES}"

SUBMISSION_RECORDS = f"SELECT * EXCLUDE (delivery) FROM {_SUBMISSION_LINES}"

LABEL_RECORDS = f"SELECT * EXCLUDE (delivery) FROM {_LABEL_LINES}"

MERGED_COMMENTS = f"""
SELECT * EXCLUDE (line_no, delivery), delivery AS from_delivery,
    id NOT IN (SELECT id FROM comments) AS is_new
FROM {_merge_candidates_sql("comments", _COMMENT_LINES)}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_RECENCY_ORDER}) = 1
"""

MERGED_SUBMISSION_RATES = f"""
WITH merged AS (
    FROM {_merge_candidates_sql("submissions", _SUBMISSION_LINES)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_RECENCY_ORDER}) = 1
), {text_scoring_ctes()}
SELECT id AS submission_id, merged.title, score AS submission_score,
    id NOT IN (SELECT id FROM submissions) AS is_new, count(pos) AS n_comments, {RATES}
FROM merged
LEFT JOIN (FROM {scorable_comments_sql(submissions="merged")} JOIN flags USING (body)) ON id = link_id
GROUP BY id, merged.title, score
"""

ALL_COMMENT_VERSIONS = _merge_candidates_sql("comments", _COMMENT_LINES)
ALL_SUBMISSION_VERSIONS = _merge_candidates_sql("submissions", _SUBMISSION_LINES)
_QUALIFY_LATEST = (
    f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_RECENCY_ORDER}) = 1"
)

REPORTS_ON_MERGED_TABLES = build_all_reports_sql(
    comments=f"(FROM {ALL_COMMENT_VERSIONS} {_QUALIFY_LATEST})",
    submissions=f"(FROM {ALL_SUBMISSION_VERSIONS} {_QUALIFY_LATEST})",
)

CORRECTED_LABELS = f"""
WITH winners AS (
    FROM {_LABEL_LINES} WHERE input_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY input_id ORDER BY delivery DESC, line_no DESC) = 1
)
SELECT input_id, label_text,
    if(input_id IN (SELECT input_id FROM hand_labels), 'replaced', 'added') AS outcome
FROM winners
UNION ALL
SELECT input_id, label_text, 'kept' FROM hand_labels ANTI JOIN winners USING (input_id)
"""

DAILY_REPORT_HISTORY = f"""
WITH candidates AS {_merge_candidates_sql("comments", _COMMENT_LINES)},
states AS (
    SELECT after_delivery, candidates.*
    FROM (SELECT delivery AS after_delivery FROM comment_lines UNION SELECT NULL)
    JOIN candidates ON delivery IS NULL OR delivery <= after_delivery
    QUALIFY row_number() OVER (PARTITION BY after_delivery, id ORDER BY {_RECENCY_ORDER}) = 1
), {text_scoring_ctes("SELECT body FROM candidates")}
SELECT after_delivery, {UTC_DATE} AS date, {COUNT_AND_RATES}
FROM {scorable_comments_sql(comments="states")} JOIN flags USING (body)
GROUP BY ALL
"""
