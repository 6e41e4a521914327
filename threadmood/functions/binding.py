"""Let-bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    # Aggregating an empty array passes the initial value to the finish function without copying it.
    return aggregate(array(), value, lambda acc, _: acc, body)
