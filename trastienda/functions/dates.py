"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, so the session time zone is ignored."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from trastienda.config import Period


def timestamp_ntz_lit(value: datetime | str | None) -> Column:
    """Create a TIMESTAMP_NTZ literal; `F.lit` alone would apply the local time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def is_in_period(date_col: str, period: Period) -> Column:
    """Check whether `date_col` falls within `period`; return null for a null date."""
    return F.col(date_col).between(period.first, period.last)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def explode_period(period: Period) -> Column:
    """Generate one row per date in `period`."""
    return F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))


def explode_dates(dates: list[date]) -> Column:
    """Generate one row per date in `dates`."""
    return F.explode(F.lit(dates).cast("array<date>"))


def time_bucket(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size time bucket, counting from 0001-01-01."""
    interval = f"INTERVAL {bucket_size // timedelta(microseconds=1)} MICROSECONDS"
    return F.expr(f"({timestamp_col} - TIMESTAMP_NTZ'0001-01-01') DIV {interval}")


def to_microseconds(timestamp_col: str) -> Column:
    """Convert to microseconds since 0001-01-01, for exact differences and sorting outside Spark."""
    return time_bucket(timestamp_col, timedelta(microseconds=1))


def calendar_day_window(partition_cols: list[str], date_col: str) -> WindowSpec:
    """Build a window whose `rangeBetween` counts calendar days, including days with no rows."""
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date(date_col))
