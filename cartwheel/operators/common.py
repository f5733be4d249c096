"""Small helpers shared by operators."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default clock of a run and the run date it implies.
DEFAULT_AS_OF = datetime(2024, 2, 1, 0, 0, 0, tzinfo=timezone.utc)


def as_of_column(as_of: datetime | str | None) -> Column:
    """A fixed run time as a TIMESTAMP literal; None means the query time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(to_datetime(as_of)).cast("timestamp")


def to_datetime(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def to_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).date()
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    return value


def percent(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole rounded half up; 0.0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * part / whole, places)
    )


def money_sum(value: Column) -> Column:
    """Sum of prices accumulated exactly as decimals, returned as DOUBLE.

    Summation order then cannot move a total across a threshold. Whole and
    fractional parts are summed apart, so that large totals keep all digits.
    """
    exact = value.cast("decimal(38,18)")
    whole = F.floor(exact).cast("decimal(20,0)")
    return F.sum(whole).cast("double") + F.sum((exact - whole).cast("decimal(19,18)")).cast("double")


def column_or_null(df: DataFrame, name: str) -> Column:
    """The named column, or a text NULL when the input lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)
