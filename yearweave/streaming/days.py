"""Date helpers for `sent_at`. Duplicates keep the original timestamp, so lookups prune by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = 86_400_000_000


def sent_day() -> Column:
    """Return the UTC date of `sent_at`, computed from the epoch to ignore the session time zone."""
    epoch_days = F.floor(F.unix_micros("sent_at") / _MICROSECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(epoch_days).alias("sent_day")


def sent_month() -> Column:
    """Return the month of `sent_day` as a YYYYMM integer, such as 202406."""
    return F.year("sent_day") * 100 + F.month("sent_day")


def get_sent_days(batch: DataFrame) -> DataFrame:
    """Return the batch's distinct `sent_day` values, broadcast as there is only one row per day."""
    return F.broadcast(batch.select(sent_day()).distinct())
