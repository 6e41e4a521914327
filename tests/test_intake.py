"""Tests for parsing raw input lines. All malformed lines are synthetic."""

import json
import random

from pyspark.sql.functions import size

from tests.forums import make_line_rows, table
from threadmood.functions.lines import infer_json_field_types, get_json_string_field
from threadmood.operators import intake
from threadmood.operators.corpus import clean_lines
from threadmood.plans.deliveries import write_parsed_lines
from threadmood.sources import schemas

NOT_SINGLE_OBJECT_LINES = [
    "",
    "  ",
    "null",
    '"text"',
    '[{"id":"a"}]',
    '{"id":"a"',
    '{"id":"a"} x',
    '{"id":"a"}}',
    '{"id":"a"}]}',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}],"x":[1',
    '{"id":"a"},null]}',
    '{"id":"a"},null]} junk',
    '{"id":"a"},{}]}',
    '{"id":"a"},null],"x":[1',
    '{"id":"a",1.5:2}',
    '{"id":01.5}',
    '{"id":1.}',
    '{"id":--1.5}',
    "{'id':'a'}",
    '{"id":"a",}',
    '{"id":"a","x":NaN}',
    '{"id":"a","x":01}',
    '{"id":"a","x":{"y":1,}}',
]
WRONG_TYPE_LINES = [
    f'{{"id":"a","score":{value}}}'
    for value in ('"1"', '""', "1.0", "1e2", "true", "[1]", '{"score":1}', str(2**63))
]
MISSING_ID_LINES = ["{}", '{"id":null}', '{"ID":"a"}', '{"media":{"id":"a"}}']
VALID_LINES = {
    '{"id":12e3,"title":1.50,"score":-0}': ("12e3", "1.50", 0),
    '{"title" : -0 ,"id":1e400}': ("1e400", "-0", None),
    r'{"id":"\\\" 1.0,","title":[1.10,{"a":2E+1}]}': (
        '\\" 1.0,',
        '[1.10,{"a":2E+1}]',
        None,
    ),
    ' {"score":-9223372036854775808, "id":"007"} ': ("007", None, -(2**63)),
    '{"id":12,"title":{"a":[1,true]},"score":null}': ("12", '{"a":[1,true]}', None),
    '{"media":{"title":"inner","score":"x"},"id":"","Title":"x"}': ("", None, None),
    r'{"id":"a","title":" 😂\n\"&amp;\" "}': ("a", ' 😂\n"&amp;" ', None),
}


def index_by_line(parsed_df, lines):
    return dict(zip(lines, parsed_df.orderBy("line_no").collect(), strict=True))


def test_json_lines_are_parsed_or_rejected_with_reason(spark):
    lines = (
        NOT_SINGLE_OBJECT_LINES
        + WRONG_TYPE_LINES
        + MISSING_ID_LINES
        + list(VALID_LINES)
    )
    lines_df = table(spark, "submission_lines", make_line_rows(lines))
    rows = index_by_line(intake.parse_json_lines(lines_df, schemas.SUBMISSIONS), lines)

    assert {line: row.reason for line, row in rows.items()} == {
        **dict.fromkeys(NOT_SINGLE_OBJECT_LINES, "not one complete JSON object"),
        **dict.fromkeys(WRONG_TYPE_LINES, "a field has the wrong type"),
        **dict.fromkeys(MISSING_ID_LINES, "no id"),
        **dict.fromkeys(VALID_LINES),
    }
    for line, row in rows.items():
        assert (row.id, row.title, row.score) == VALID_LINES.get(
            line, (None, None, None)
        )


def test_valid_and_quarantined_lines_reconcile_with_input(spark, tmp_path):
    lines_df = table(
        spark,
        "submission_lines",
        make_line_rows(NOT_SINGLE_OBJECT_LINES, VALID_LINES, VALID_LINES),
    )
    parsed_df = intake.parse_json_lines(lines_df, schemas.SUBMISSIONS)
    stored_df = write_parsed_lines(parsed_df, str(tmp_path / "intake"))

    assert intake.get_valid_records(stored_df).count() == 2 * len(VALID_LINES)
    quarantined_rows = intake.get_quarantined_lines(stored_df).drop("reason").collect()
    assert sorted(map(tuple, quarantined_rows)) == make_line_rows(
        NOT_SINGLE_OBJECT_LINES
    )


def test_label_parsing_preserves_values_as_strings(spark):
    skipped = ("skipped", None, None)
    rejected = ("rejected", None, None)
    expected = {
        "": skipped,
        "input_id,label_text": skipped,
        '"input_id","label_text"': ("ok", "input_id", "label_text"),
        " 1e3 ,1.0": ("ok", " 1e3 ", "1.0"),
        ',""': ("ok", None, None),
        '"a,b","say ""no"""': ("ok", "a,b", 'say "no"'),
        'a"b,c""d\\': ("ok", 'a"b', 'c""d\\'),
        '"""",x': ("ok", '"', "x"),
        " ": rejected,
        "a,b,": rejected,
        '"a,b': rejected,
        'a,"b""': rejected,
        '"a" ,b': rejected,
    }
    parsed_df = intake.parse_label_lines(
        table(spark, "label_lines", make_line_rows(expected))
    )
    rows = index_by_line(parsed_df, expected)
    assert {
        line: (r.status, r.input_id, r.label_text) for line, r in rows.items()
    } == expected


def test_field_types_are_inferred_from_syntax_using_last_duplicate_key(spark):
    lines = [
        '{"a":"1","a":1,"A":1.0,"b":1e2,"c":' + "9" * 50 + "}",
        r'{"a":"\"{","b":"true","c":{"a":null,"a":1},"":[],"d":null,"e":false}',
        "{}",
        *NOT_SINGLE_OBJECT_LINES,
    ]
    lines_df = table(spark, "comment_lines", make_line_rows(lines))
    profile = intake.profile_fields(lines_df, "delivery").collect()

    assert {(row.n_lines, row.n_objects) for row in profile} == {(1, 3)}
    assert sorted((row.field, row.json_type) for row in profile) == [
        ("", "array"),
        ("A", "number"),
        ("a", "integer"),
        ("a", "string"),
        ("b", "number"),
        ("b", "string"),
        ("c", "integer"),
        ("c", "object"),
        ("d", "null"),
        ("e", "boolean"),
    ]


def test_clean_lines_processes_only_string_bodies(spark):
    expected = {
        r'{"body":"No gap, café 😂 half\ud83d","score":"x"}': "nogap , caf half",
        r'{"body":"a \\ud83d"}': "a ud83d",
        '{"body":"12"}': "12",
        '{"body":""}': "",
        '{"body":12}': None,
        '{"body":["a"]}': None,
        '{"body":null}': None,
        '{"media":{"body":"a"}}': None,
        '{"body":"a"} x': None,
        '{"body":"a"},null]}': None,
        '{"body":"a"},null]} junk': None,
    }
    rows = index_by_line(
        clean_lines(table(spark, "comment_lines", make_line_rows(expected))), expected
    )
    assert {line: row.parsed for line, row in rows.items()} == expected


def test_fuzzed_lines_match_strict_json_parser(spark):
    valid_line = (
        r'{"id":12e3,"title":"a \"1.5\", b","x":[-0,{"id":1.50}],"score":-7,"y":null}'
    )
    rng, lines = random.Random(6), set()
    while len(lines) < 5_000:
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line))
            replacement = rng.choice([*'{}[]",:\\ -.e01', "", ",null]}"])
            line = line[:position] + replacement + line[position + rng.randint(0, 2) :]
        lines.add(line)

    def reference_parse(line):
        try:
            record = json.loads(line, parse_float=str.encode, parse_int=str.encode)
        except ValueError:
            return False, None, None
        if not isinstance(record, dict):
            return False, None, None
        title = record.get("title")
        score = record.get("score")
        is_integer = isinstance(score, bytes) and score.lstrip(b"-").isdigit()
        is_valid = record.get("id") is not None and (score is None or is_integer)
        return is_valid, title if isinstance(title, str) else None, len(record)

    lines_df = table(spark, "submission_lines", make_line_rows(lines)).select(
        "*",
        get_json_string_field("line", "title").alias("as_string"),
        size(infer_json_field_types("line")).alias("n_fields"),
    )
    rows = index_by_line(intake.parse_json_lines(lines_df, schemas.SUBMISSIONS), lines)
    actual = {
        line: (row.status == "ok", row.as_string, row.n_fields)
        for line, row in rows.items()
    }
    assert [
        (line, actual[line]) for line in lines if actual[line] != reference_parse(line)
    ] == []
