"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_SECONDS_PER_DAY = 86_400


def utc_date(df: DataFrame, column: str) -> Column:
    """Return the UTC date of a timestamp. Timestamps without a time zone are treated as UTC."""
    if isinstance(df.schema[column].dataType, TimestampType):
        epoch_days = F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY)
        return F.date_from_unix_date(epoch_days.cast("int"))
    return F.col(column).cast("date")
