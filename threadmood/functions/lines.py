"""Strict parsing of single JSON and CSV lines. Malformed lines yield nulls and never raise."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from threadmood.functions import ColumnOrName, as_column
from threadmood.functions.binding import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
# Randomly generated per process so that it cannot collide with input data.
_SENTINEL = f"t{uuid.uuid4().hex[:16]}"


def parse_json_object(line: ColumnOrName, object_type: StructType | MapType) -> Column:
    """Parse a JSON line as `object_type`, returning a struct of `value` and `fit`.

    `value` is null unless the line is exactly one complete JSON object. `fit` indicates whether
    all of its fields conform to `object_type`.
    """
    # `from_json` ignores trailing content and unwraps an array of objects. Wrap the line in an
    # array: the sentinel is the second element only if the line is exactly one value.
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":"end"}}]}}')
    )
    if isinstance(object_type, StructType):
        object_type = StructType([*object_type, StructField(_SENTINEL, StringType())])
    schema = (
        StructType().add(_SENTINEL, ArrayType(object_type)).add("misfit", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        value = when(get(items, 1)[_SENTINEL].isNotNull(), get(items, 0))
        return struct(value.alias("value"), parsed["misfit"].isNull().alias("fit"))

    return bind(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_json_record(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a line with `parse_json_object`, preserving numeric literals in string fields verbatim.

    Spark would otherwise normalize them, turning the ids `12e3` and `1.2e4` both into `12000.0`.
    """
    is_string_by_field = {
        field.name: field.dataType == StringType() for field in schema
    }
    # Negative zero is the only integer Spark normalizes, and integer fields must still accept it.
    integer_fields = "|".join(
        name for name, is_string in is_string_by_field.items() if not is_string
    )
    negative_zero_pattern = rf'"(?:{integer_fields})"\s*+:\s*+-0(?![.eE\d])'
    number_pattern = (
        r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}\]])"
    )
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    prefix_pattern = rf'(?:{negative_zero_pattern}|{string_pattern}|(?!{number_pattern})(?:\d++|[^"]))*+'
    quoted = regexp_replace(
        line,
        rf"\G({prefix_pattern})({number_pattern})",
        f'$1"{_SENTINEL}$2{_SENTINEL}"',
    )
    # Quoting costs more than the parsing itself, so apply it only to the few lines that may need it.
    may_need_quotes = regexp_like(line, lit(r"\d(?:[.eE][+-]?\d|(?<=-0))"))
    prepared = when(may_need_quotes, quoted).otherwise(as_column(line))

    def restore_literals(parsed: Column) -> Column:
        value = parsed["value"]
        fields = (
            (_strip_sentinel(value[name]) if is_string else value[name]).alias(name)
            for name, is_string in is_string_by_field.items()
        )
        return parsed.withField("value", when(value.isNotNull(), struct(*fields)))

    return bind(parse_json_object(prepared, schema), restore_literals)


def _strip_sentinel(text: Column) -> Column:
    stripped = regexp_replace(text, f'"?{_SENTINEL}([^t]++){_SENTINEL}"?', "$1")
    return when(text.contains(_SENTINEL), stripped).otherwise(text)


def get_json_string_field(line: ColumnOrName, field: str) -> Column:
    """Return a top-level field of a JSON object, or null if it is missing or not a string."""
    value = parse_json_object(line, StructType().add(field, VariantType()))["value"][
        field
    ]
    return bind(
        value, lambda v: when(schema_of_variant(v) == "STRING", v.cast("string"))
    )


def drop_surrogate_escapes(line: ColumnOrName) -> Column:
    """Remove surrogate escapes from a JSON line; an unpaired surrogate would decode to `?`."""
    return regexp_replace(line, r"(\\\\)|\\u[dD][89abcdefABCDEF]\p{XDigit}{2}", "$1")


def infer_json_field_types(line: ColumnOrName) -> Column:
    """Return each top-level `field` and its `json_type`, or null if the line is not a JSON object.

    Duplicate keys resolve to their last value.
    """
    # All values are parsed as strings, so prefix JSON strings to distinguish "1" from 1. Keys get
    # the prefix too.
    prefixed = regexp_replace(line, _JSON_STRING_PATTERN, '"s$1')
    fields = parse_json_object(prefixed, MapType(StringType(), StringType()))["value"]

    def to_field_types(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        deduplicated = F.filter(
            entries,
            lambda entry, i: array_position(reversed_keys, entry["key"])
            == size(entries) - i,
        )
        return transform(
            deduplicated,
            lambda entry: struct(
                substr(entry["key"], lit(2)).alias("field"),
                _infer_json_type(entry["value"]).alias("json_type"),
            ),
        )

    return bind(map_entries(fields), to_field_types)


def _infer_json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text.startswith("s"), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"^-?\d+$"), "integer")
        .otherwise("number")
    )


def parse_csv_fields(line: ColumnOrName, n_fields: int) -> Column:
    """Parse a CSV line into an array of fields, converting empty fields to null.

    Return null unless the line is correctly quoted and has exactly `n_fields` fields.
    """
    pattern = r"\A" + ",".join([f"({_CSV_FIELD_PATTERN})"] * n_fields) + r"\z"
    raw_fields = array(
        *(regexp_extract(line, pattern, group + 1) for group in range(n_fields))
    )
    return when(regexp_like(line, lit(pattern)), transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )
