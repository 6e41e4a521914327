"""Convert epoch seconds to calendar periods in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, substring, trunc

from threadmood.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def utc_date(seconds: ColumnOrName) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_week(seconds: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week."""
    return trunc(utc_date(seconds), "week")


def utc_month(seconds: ColumnOrName) -> Column:
    """Return the UTC month, formatted as `yyyy-MM`."""
    return substring(utc_date(seconds).cast("string"), 1, 7)
