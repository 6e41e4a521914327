"""Builders for small test corpora. All texts, addresses and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadmood.sources.files import create_small_dataframe

SYLLABLES = {
    "en": "the ing er an th on st ly".split(),
    "de": "sch ung keit ü ge ein pf ß".split(),
    "ru": "на ст ов пр ие ко ль ый".split(),
}
# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row kept keep_id score fingerprint node root count hash item start end length piece offset "
    "label language lang_pred kind value block spans a.b"
).split()


def prose(seed, count, language="en"):
    """Generate `count` synthetic words grouped into sentences, deterministically for each seed."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


BENCHMARK = [
    (1, prose("item", 30)),
    (2, None),
    (None, prose("nameless", 12)),
    (3, ""),
] * 2

EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\r\n",
    2: "\n",
    3: "one",
    4: "1234 ... 56",
    5: "😂 x\xa0y  z\x00 <|endoftext|> İ",
    6: prose("copied", 90),
    7: prose("copied", 90).replace(" ", " \n"),
    8: prose("copied", 90).upper(),
    9: f"{prose(9, 50)} {BENCHMARK[0][1]} {BENCHMARK[2][1]}",
    10: f"é😂 ann@mail.example.org 10.0.0.1 token='{'ab12' * 9}'\nReleased under the MIT License.",
    11: prose(11, 70, "de"),
    12: "\n".join(prose(line, 100) for line in range(100, 800)),
    13: "a" * 70_000,
    14: "la " * 3_000,
    2**62: prose("copied", 90),
}


def make_documents_df(spark, texts):
    """Create a documents DataFrame from a dict of texts by id, or a sequence indexed from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def write_corpus(data_dir: Path, rows, labels=(), benchmark=BENCHMARK) -> str:
    """Write the corpus tables, adding the conflicting columns to `(doc_id, text, lang)` rows."""
    long_type, string_type = pa.int64(), pa.string()
    extra_columns = dict.fromkeys(["source", *CONFLICTING_COLUMN_NAMES], string_type)
    tables = {
        "documents": (
            rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                **extra_columns,
            },
        ),
        "labels": (labels, {"doc_id": long_type, "quality": pa.int32()}),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (table_rows, schema) in tables.items():
        records = [
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") | dict(zip(schema, row))
            for row in table_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_texts(data_dir):
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
