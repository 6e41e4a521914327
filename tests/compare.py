"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(path.stem)
    return conn


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_keys, [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_same_rows(got: Iterable[tuple], wanted: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    got, wanted = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (got, wanted)
    )
    pairs = zip(got, wanted)
    mismatches = [
        (g, w)
        for g, w in pairs
        if len(g) != len(w) or not all(map(_values_match, g, w))
    ]
    assert len(got) == len(
        wanted
    ), f"{len(got)} rows for {len(wanted)}; first: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ; first: {mismatches[:2]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the non-empty result of `sql`."""
    got = result_df.toArrow()
    wanted = connect(data_dir).sql(sql).to_arrow_table()
    assert wanted.num_rows > 0
    assert [(f.name, f.type) for f in got.schema] == [
        (f.name, f.type) for f in wanted.schema
    ]
    assert_same_rows(*(zip(*table.to_pydict().values()) for table in (got, wanted)))
