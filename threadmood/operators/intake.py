"""Parse and validate raw input lines. Every line produces one row with a `status`.

Rejected lines retain their raw text and a `reason`, so they can be fixed and reprocessed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from threadmood.functions.lines import (
    parse_csv_fields,
    infer_json_field_types,
    parse_json_record,
)
from threadmood.operators.skew import join_skewed
from threadmood.sources import schemas
from threadmood.sources.scratch import materialize

OK = "ok"
SKIPPED = "skipped"
REJECTED = "rejected"


def parse_json_lines(
    lines: DataFrame, schema: StructType, key: str = "id"
) -> DataFrame:
    """Parse each `line` as one JSON object, which must match `schema` and have a non-null `key`."""
    parsed = lines.withColumn("_parsed", parse_json_record("line", schema))
    record = col("_parsed.value")
    reason = (
        when(record.isNull(), "not one complete JSON object")
        .when(~col("_parsed.fit"), "a field has the wrong type")
        .when(record[key].isNull(), f"no {key}")
    )
    status = when(reason.isNull(), OK).otherwise(REJECTED)
    return _with_parse_status(
        parsed, status, reason, {name: record[name] for name in schema.names}
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV `line` into `input_id` and `label_text`, skipping headers and blank lines."""
    names = schemas.LABELS.names
    parsed = lines.withColumn("_parsed", parse_csv_fields("line", len(names)))
    status = (
        when(col("line").isin("", ",".join(names)), SKIPPED)
        .when(isnull("_parsed"), REJECTED)
        .otherwise(OK)
    )
    reason = lit(f"not {len(names)} well-quoted fields")
    fields = {name: get("_parsed", index) for index, name in enumerate(names)}
    return _with_parse_status(parsed, status, reason, fields)


def _with_parse_status(
    parsed: DataFrame, status: Column, reason: Column, fields: dict[str, Column]
) -> DataFrame:
    is_ok = col("status") == OK
    is_rejected = col("status") == REJECTED
    columns = {name: when(is_ok, value) for name, value in fields.items()}
    columns |= {
        "line": when(is_rejected, col("line")),
        "reason": when(is_rejected, reason),
    }
    return parsed.withColumn("status", status).withColumns(columns).drop("_parsed")


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed.filter(col("status") == OK).drop("status", "line", "reason")


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their reason and, if known, their source location."""
    line_cols = [name for name in schemas.LINES.names if name in parsed.columns]
    return parsed.filter(col("status") == REJECTED).select(*line_cols, "reason")


def profile_fields(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count lines (`n_lines`) per group, top-level `field` and `json_type`.

    `n_objects` is the total number of JSON objects in the group. Lines are pre-aggregated by
    schema, so only the distinct schemas are exploded.
    """
    schema_counts = lines.groupBy(
        *group_cols, infer_json_field_types("line").alias("shape")
    ).count()
    # Append a null sentinel entry to count the object itself, even if it is `{}`.
    entries = concat("shape", array(lit(None)))
    counts = (
        schema_counts.select(*group_cols, "count", inline(entries))
        .groupBy(*group_cols, "field", "json_type")
        .agg(F.sum("count").alias("n_lines"))
    )
    counts = materialize(counts, "field-counts")
    object_counts = counts.filter(isnull("field")).select(
        *group_cols, col("n_lines").alias("n_objects")
    )
    return join_skewed(counts.filter(isnotnull("field")), object_counts, group_cols)
