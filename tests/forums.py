"""Builders for small forum test datasets. All comments, names and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from threadmood.sources.files import create_small_dataframe
from threadmood.sources.forum import TABLE_SCHEMAS
from threadmood.sources.states import US_STATES

SECONDS_PER_DAY = 86_400
NEW_YEAR_EPOCH = 1_514_764_800
INVALID_DAY_EPOCH = 1_546_214_400

# These weights classify `good` as positive only, `bad` as negative only and other words as neither.
MODEL_TERMS = [("good", 3.0, -1.0), ("bad", -1.0, 3.0)]
MODEL_INTERCEPTS = [("tiny", -2.0, -2.0)]


def make_comment(id: str, body: str | None = "good", **fields: object) -> dict:
    defaults = {
        "link_id": "t3_s1",
        "created_utc": NEW_YEAR_EPOCH,
        "parent_id": "t3_s1",
        "retrieved_on": 1,
    }
    return {"id": id, "body": body, **defaults, **fields}


def make_submission(id: str, title: str | None = "Title", **fields: object) -> dict:
    return {"id": id, "title": title, "score": 1, "retrieved_on": 1, **fields}


def make_line_rows(*batches: Iterable[str | dict]) -> list[tuple]:
    """Build rows for a raw-line table, numbered across batches, with dicts serialized as JSON."""
    lines = [
        (batch_id, line if isinstance(line, str) else json.dumps(line))
        for batch_id, batch in enumerate(batches, 1)
        for line in batch
    ]
    return [(2 * index, *fields) for index, fields in enumerate(lines)]


def _to_row_tuples(name: str, rows: Iterable[dict | tuple]) -> list[tuple]:
    columns = TABLE_SCHEMAS[name].names
    return [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the forum table `name`; missing fields are null."""
    return create_small_dataframe(
        spark, _to_row_tuples(name, rows), TABLE_SCHEMAS[name]
    )


def write_rows(path: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows as one Parquet file with the schema of the forum table `name`."""
    records = [
        dict(zip(TABLE_SCHEMAS[name].names, row)) for row in _to_row_tuples(name, rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_forum_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all forum tables. Omitted tables are empty, except for the model and state tables."""
    defaults = {
        "model_terms": MODEL_TERMS,
        "model_intercepts": MODEL_INTERCEPTS,
        "us_states": list(zip(US_STATES)),
    }
    for name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet", name, (defaults | tables).get(name, [])
        )
    return str(data_dir)


_WORDS = """
    good bad plan the not very not_good don't Don't and/or naïve - tis ol 3.50 😂 , . !
""".split()
_BODIES = [
    None,
    "",
    " \n",
    "[deleted]",
    "&gt; good",
    " &gt; good",
    "bad /s",
    "bad /S",
    "a.com/so",
]
_TITLES = [
    None,
    "",
    "null",
    "Good",
    "good",
    " good ",
    'a, "bad" \\',
    "two\r\nlines",
    "é",
    "😂",
    "ｚ",
]
_FLAIRS = [
    None,
    None,
    "",
    "Texas",
    "Texas",
    "texas",
    "Ohio",
    "Ohio ",
    "District of Columbia",
]
_LABELS = ["1", "1", "-1", "-1", "-1", "0", None, "", " 1", "1.0", "+1"]
_MALFORMED_JSON = [
    "",
    "null",
    "[1,2]",
    "{}",
    '{"id": "cut',
    "<html>",
    '{"id":"x","score":2.5}',
]
_EDGE_CASE_CSV = [
    "",
    "input_id,label_text",
    "c1",
    "c1,1,x",
    '"c2","a, ""b"""',
    '"c3,1',
    '"c3"x,1',
    ",1",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate forum tables in which every type of edge case occurs frequently."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_random_comment(index: int, retrieved_on: int | None) -> dict:
        words = " ".join(rng.choices(_WORDS, k=rng.randint(1, 9)))
        day_offset = choice([-9, -8, -1, 0, 0, 1, 6, 7, 20, 45])
        created_utc = (
            NEW_YEAR_EPOCH + day_offset * SECONDS_PER_DAY + rng.randrange(9) * 900
        )
        return make_comment(
            f"c{index}",
            choice(_BODIES) if rng.random() < 0.2 else words,
            link_id=choice(
                ["t3_s0"] * 6 + [f"t3_s{n}" for n in range(16)] + [None, "t3", "xx_s1"]
            ),
            created_utc=choice([created_utc] * 18 + [None, INVALID_DAY_EPOCH + 5]),
            author_flair_text=choice(_FLAIRS),
            score=choice([None, -5_000_000, -1, 0, 1, 1, 2, 7, 2**40]),
            author=choice([None, "[deleted]", "ann", "Ann", "bo", "cy"]),
            parent_id=choice(
                [f"t1_c{index - rng.randint(-1, 6)}"] * 12
                + ["t3_s0"] * 4
                + [None, "c1"]
            ),
            retrieved_on=retrieved_on,
        )

    def make_random_submission(index: int, retrieved_on: int | None) -> dict:
        score = choice([None, -3, 0, 5, 5, 900])
        return make_submission(
            f"s{index}", choice(_TITLES), score=score, retrieved_on=retrieved_on
        )

    def make_raw_lines(make_record, num_ids: int, batch_size: int) -> list[tuple]:
        timestamps = [None, 1, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 1, NEW_YEAR_EPOCH + 9]
        batches = [
            [
                make_record(rng.randrange(num_ids), choice(timestamps))
                for _ in range(batch_size)
            ]
            for _ in range(2)
        ]
        return make_line_rows(
            *(batch + batches[0][:3] + _MALFORMED_JSON for batch in batches)
        )

    comments = [make_random_comment(n, NEW_YEAR_EPOCH) for n in range(360)]
    comments += [make_random_comment(n, NEW_YEAR_EPOCH + 1) for n in range(0, 360, 9)]
    submissions = [
        make_random_submission(n, NEW_YEAR_EPOCH) | {"title": t}
        for n, t in enumerate(_TITLES)
    ]
    submissions += [
        make_random_submission(n, NEW_YEAR_EPOCH + 1) for n in (0, 3, 11, 12, 99)
    ] + [make_submission("")]
    labels = [(f"c{rng.randrange(120)}", choice(_LABELS)) for _ in range(200)]
    label_batches = [
        [f"c{rng.randrange(150)},{choice(_LABELS) or ''}" for _ in range(40)]
        for _ in range(2)
    ]
    phrases = [
        "",
        "not_good",
        "very_bad",
        "the_good_plan",
        "don't",
        "dont",
        "'tis",
        "-",
        "naïve",
    ]
    return {
        "comments": comments + comments[:20],
        "submissions": submissions + submissions[:2],
        "hand_labels": labels + [(None, None), (None, "1"), ("C1", "1"), ("c1 ", "-1")],
        "comment_lines": make_raw_lines(make_random_comment, 400, 120),
        "submission_lines": make_raw_lines(make_random_submission, 18, 12),
        "label_lines": make_line_rows(
            *(batch + _EDGE_CASE_CSV for batch in label_batches)
        ),
        "model_terms": [
            *MODEL_TERMS,
            *(
                (term, choice([-1.5, 0.25, 0.5]), choice([0.0, 0.5, 1.0]))
                for term in phrases
            ),
        ],
    }
