"""A Parquet table whose upsert and lookup costs scale with the number of keys involved."""

import math
import posixpath
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from threadmood.operators.sieve import BloomFilter
from threadmood.operators.skew import join_skewed
from threadmood.sources.commits import CommitLog
from threadmood.sources.files import ARCHIVE_CODEC, create_small_dataframe
from threadmood.sources.scratch import materialize
from threadmood.sources.sizes import can_broadcast

BUCKET_BYTES = 64 * 2**20
_COMPACTION_PREFIX = "compaction-"
_BUCKET_COLUMN = "key_bucket"
# A key that takes two or three bytes on disk takes dozens as a broadcast row.
_KEY_EXPANSION_FACTOR = 16


class KeyedTable:
    """A merge-on-read table of rows grouped by `key`, with null-safe key matching.

    Each commit appends a part containing only its own rows, and reads skip rows superseded by a
    later part. At `max_parts`, the newer parts are compacted. A large part is bucketed by a hash of
    the first key column, either during compaction or once a commit has few enough keys for a lookup
    to benefit from bucket pruning.

    Writes are idempotent: each has a tag and is skipped if that tag is already committed, so
    retries are safe. If `schema` is given, the table reads as empty before its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        max_parts: int = 32,
    ):
        self.spark = spark
        self.key = list(key)
        self.schema = schema
        self.max_parts = max_parts
        self._log = CommitLog(spark, base_dir)

    @property
    def tags(self) -> list[str]:
        """The commit tags, oldest first, excluding compactions."""
        return [tag for tag in self._log.tags if not tag.startswith(_COMPACTION_PREFIX)]

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot just before the commit tagged `before`.

        If `keys` is given, return only the rows that match it on the key columns it contains, which
        must include the first. Only the matching buckets are read. `keys` is evaluated several
        times, so it should be cheap to compute or materialized.
        """
        num_commits = (
            len(self._log.tags) if before is None else self._log.tags.index(before)
        )
        if num_commits == 0:
            if self.schema is None:
                raise FileNotFoundError(
                    f"nothing had been stored in {self._log.folder}"
                )
            return create_small_dataframe(self.spark, [], self.schema)
        commit = self._log.record(num_commits - 1)
        return _drop_tombstones(self._newest(commit, commit["parts"], keys))

    def changes(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        return _drop_tombstones(self._part_of(tag))

    def replaced(self, tag: str) -> DataFrame:
        """Return the rows overwritten or deleted by the upsert with this tag."""
        return self.read(before=tag, keys=self._part_of(tag))

    def amended(self, updates: DataFrame) -> DataFrame:
        """Return the current rows whose keys are in `updates`, with its non-key columns applied.

        `updates` must have one row per full key, and should be cheap to compute or materialized.
        Current versions are resolved from the keys alone, so the remaining columns are shuffled at
        most once.
        """
        commit = self._log.record()
        scanned = self._scan(
            commit, chain(*(self._folders(part, updates) for part in commit["parts"]))
        )
        candidates = BloomFilter(updates.select(*self.key)).passed(scanned)
        latest_versions = candidates.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        versioned_updates = materialize(
            _join_on_keys(self.key, updates, latest_versions, "left"), "amendments"
        )
        projected = candidates.drop(*updates.drop(*self.key).columns)
        updated = _join_on_keys(
            [*self.key, "_version"],
            projected,
            versioned_updates,
            "inner",
            scanned,
            wide=True,
        )
        return _drop_tombstones(updated.select(*scanned.columns))

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the whole table with `df`."""
        if tag not in self._log.tags:
            self._commit(df.withColumn("_removed", lit(False)), tag, earlier=[])

    def upsert(self, df: DataFrame, tag: str, remove: DataFrame | None = None) -> None:
        """Write `df`, replacing all existing rows whose key is in `df` or `remove`."""
        if tag in self._log.tags:
            return
        delta = df.withColumn("_removed", lit(False))
        if remove is not None:
            tombstones = remove.select(*self.key, lit(True).alias("_removed"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        if len(self._parts()) >= self.max_parts:
            self._merge_from(
                _find_compaction_start([part["bytes"] for part in self._parts()])
            )
        self._commit(delta, tag, self._parts())
        self.divide_for(self._part_of(tag))

    def add(self, counts: DataFrame, tag: str) -> None:
        """Increment the stored counts by `counts`, treating every non-key column as a count."""
        if tag in self._log.tags:
            return
        if not self.tags:
            existing = counts.limit(0)
        elif self._is_small():
            existing = self.read()
        else:
            counts = materialize(counts, "added-counts")
            existing = self.read(keys=counts)
        sums = [
            F.sum(name).alias(name) for name in counts.columns if name not in self.key
        ]
        combined = counts.withColumn("_new", lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        totals = combined.groupBy(*self.key).agg(*sums, bool_or("_new").alias("_new"))
        self.upsert(totals.filter("_new").drop("_new"), tag)

    def compact(self) -> None:
        """Merge all parts into one, so that reads become a plain scan."""
        self._merge_from(0)

    def divide_for(self, keys: DataFrame) -> None:
        """Bucket the large parts if the buckets would outnumber the distinct `keys`.

        A lookup of many keys reads every bucket, so it would not benefit from the rewrite.
        """
        for index, part in enumerate(self._parts() if self.key else []):
            if part["buckets"] == 1 and part["bytes"] > BUCKET_BYTES:
                num_buckets = math.ceil(part["bytes"] / BUCKET_BYTES)
                if (
                    0
                    < keys.agg(approx_count_distinct(self.key[0])).first()[0]
                    < num_buckets
                ):
                    self._merge_from(index)
                    return

    def _parts(self) -> list[dict]:
        return self._log.record()["parts"] if self._log.tags else []

    def _is_small(self) -> bool:
        paths = chain(*map(self._folders, self._parts()))
        return can_broadcast(self._scan(self._log.record(), paths))

    def _part_of(self, tag: str) -> DataFrame:
        commit = self._log.record(self._log.tags.index(tag))
        return self._scan(commit, self._folders(commit["parts"][-1]))

    def _merge_from(self, start_index: int) -> None:
        commit = self._log.record()
        earlier_parts = commit["parts"][:start_index]
        parts_to_merge = commit["parts"][start_index:]
        merged = self._newest(commit, parts_to_merge)
        total_bytes = sum(part["bytes"] for part in parts_to_merge)
        self._commit(
            merged if earlier_parts else merged.filter(~col("_removed")),
            f"{_COMPACTION_PREFIX}{len(self._log.tags)}",
            earlier_parts,
            math.ceil(total_bytes / BUCKET_BYTES) if self.key else 1,
        )

    def _commit(
        self, df: DataFrame, tag: str, earlier: list[dict], num_buckets: int = 1
    ) -> None:
        """Write `df` as a new part and commit it on top of the `earlier` parts."""
        name = self._log.new_data_name()
        path = self._log.path(name)
        df = df.withColumn("_version", lit(len(self._log.tags)))
        if num_buckets > 1:
            bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            bucketed.write.partitionBy(_BUCKET_COLUMN).parquet(
                path, compression=ARCHIVE_CODEC
            )
        else:
            df.write.parquet(path, compression=ARCHIVE_CODEC)
        part = {
            "name": name,
            "bytes": self._log.files.size(path),
            "buckets": num_buckets,
        }
        self._log.commit(
            tag, {"parts": [*earlier, part], "schema": df.schema.jsonValue()}
        )

    def _newest(
        self, commit: dict, parts: list[dict], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows or tombstones from the latest part that contains the key."""
        paths_by_part = [self._folders(part, keys) for part in parts]
        key_filter = (
            (lambda df: df) if keys is None else _make_key_filter(keys, self.key)
        )
        scanned = self._scan(commit, chain(*paths_by_part))
        if len(parts) == 1:
            return key_filter(scanned)
        deltas = key_filter(self._scan(commit, chain(*paths_by_part[1:])))
        latest_versions = deltas.groupBy(*self.key).agg(
            F.max("_version").alias("_latest")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            is_latest = isnull("_latest") | (col("_version") == col("_latest"))
            return (
                _join_on_keys(self.key, df, latest_versions, "left", scanned)
                .filter(is_latest)
                .drop("_latest")
            )

        if keys is not None or not self.key or can_broadcast(latest_versions):
            return drop_superseded(key_filter(scanned))
        bloom_filter = BloomFilter(deltas.select(*self.key))
        return bloom_filter.stopped(scanned).unionByName(
            drop_superseded(bloom_filter.passed(scanned))
        )

    def _folders(self, part: dict, keys: DataFrame | None = None) -> list[str]:
        """Return a part's directories, pruning buckets that cannot contain any of the `keys`."""
        path = self._log.path(part["name"])
        if part["buckets"] == 1:
            return [path]
        dir_names = set(self._log.files.names(path))
        if keys is not None:
            matching_buckets = (
                keys.select(self._bucket(part["buckets"])).distinct().collect()
            )
            dir_names &= {
                f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in matching_buckets
            }
        return [posixpath.join(path, name) for name in sorted(dir_names)]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(num_buckets))

    def _scan(self, commit: dict, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )


def _make_key_filter(
    keys: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins its input with `keys`, shuffling few unmatched rows."""
    join_columns = [name for name in key if name in keys.columns]
    distinct_keys = keys.select(*join_columns).distinct()
    if can_broadcast(distinct_keys, _KEY_EXPANSION_FACTOR):
        return lambda df: _join_on_keys(join_columns, df, distinct_keys, "left_semi")
    bloom_filter = BloomFilter(keys.select(*join_columns))
    return lambda df: _join_on_keys(
        join_columns,
        bloom_filter.passed(df),
        distinct_keys,
        "left_semi",
        df,
        growth=_KEY_EXPANSION_FACTOR,
    )


def _find_compaction_start(part_sizes: list[int]) -> int:
    """Return the index of the first part to compact.

    To limit write amplification, an older part is included only once the newer parts total at
    least half its size.
    """
    start_index = max(len(part_sizes) - 2, 0)
    while start_index > 0 and part_sizes[start_index - 1] <= 2 * sum(
        part_sizes[start_index:]
    ):
        start_index -= 1
    return start_index


def _join_on_keys(
    join_columns: Sequence[str],
    left_df: DataFrame,
    right_df: DataFrame,
    how: str,
    left_scan: DataFrame | None = None,
    wide: bool = False,
    growth: int = 1,
) -> DataFrame:
    """Run a null-safe, skew-aware join on `join_columns`.

    `left_scan` is the plain scan underlying `left_df`, where hot keys are cheaper to detect.
    """
    # Join on a struct: unlike plain columns, struct fields compare equal when both are null.
    inputs = left_df, right_df, left_df if left_scan is None else left_scan
    left, right, left_keys = (
        df.withColumn("_key", struct(*join_columns)) for df in inputs
    )
    return join_skewed(
        left, right.drop(*join_columns), "_key", how, left_keys, wide, growth
    ).drop("_key")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("_removed")).drop("_removed", "_version")
