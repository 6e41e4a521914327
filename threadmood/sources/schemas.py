"""Explicit input schemas, which avoid an extra pass over the data for schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


COMMENTS = _build_schema(
    id=_TEXT,
    body=_TEXT,
    link_id=_TEXT,
    created_utc=_LONG,
    author_flair_text=_TEXT,
    score=_LONG,
    author=_TEXT,
    parent_id=_TEXT,
    retrieved_on=_LONG,
)
SUBMISSIONS = _build_schema(
    id=_TEXT, title=_TEXT, score=_LONG, created_utc=_LONG, retrieved_on=_LONG
)
LABELS = _build_schema(input_id=_TEXT, label_text=_TEXT)
LINES = _build_schema(line_no=_LONG, delivery=IntegerType(), line=_TEXT)
MODEL_TERMS = _build_schema(term=_TEXT, pos_weight=_DOUBLE, neg_weight=_DOUBLE)
MODEL_INTERCEPTS = _build_schema(
    model_name=_TEXT, pos_intercept=_DOUBLE, neg_intercept=_DOUBLE
)
STATES = _build_schema(state_name=_TEXT)
