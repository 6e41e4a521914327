"""Deterministic, hash-based random values.

Each value is a hash of a key, so it does not depend on row order or partitioning, and a task
retried after executor loss produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from threadmood.functions import ColumnOrName


def uniform(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent values."""
    digest = md5(concat(lit(f"{salt}:{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32
