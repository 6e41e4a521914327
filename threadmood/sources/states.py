"""The default list of states that author flairs are matched against."""

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources import schemas
from threadmood.sources.files import create_small_dataframe

# The 50 US states and the District of Columbia.
US_STATES = tuple(name.strip() for name in """
    Alabama, Alaska, Arizona, Arkansas, California, Colorado, Connecticut, Delaware,
    District of Columbia, Florida, Georgia, Hawaii, Idaho, Illinois, Indiana, Iowa, Kansas,
    Kentucky, Louisiana, Maine, Maryland, Massachusetts, Michigan, Minnesota, Mississippi,
    Missouri, Montana, Nebraska, Nevada, New Hampshire, New Jersey, New Mexico, New York,
    North Carolina, North Dakota, Ohio, Oklahoma, Oregon, Pennsylvania, Rhode Island,
    South Carolina, South Dakota, Tennessee, Texas, Utah, Vermont, Virginia, Washington,
    West Virginia, Wisconsin, Wyoming
    """.split(","))


def us_states(spark: SparkSession) -> DataFrame:
    """Return `US_STATES` as a DataFrame with a single `state_name` column."""
    return create_small_dataframe(
        spark, [(name,) for name in US_STATES], schemas.STATES
    )
