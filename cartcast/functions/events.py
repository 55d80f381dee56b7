"""Row-level expressions for the behaviour log."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.domain import ACTION_TYPES
from cartcast.periods import midnight_sql


def type_indicators() -> dict[str, Column]:
    """One-hot encode the action type. Null or unknown types get 0 in every column."""
    return {f"action_{t}": F.expr(f"IF(type = {t}, 1, 0)") for t in ACTION_TYPES}


def action_date() -> Column:
    """Return the date part of `action_time`."""
    return F.expr("CAST(action_time AS DATE)")


def age_days(as_of: date | str) -> Column:
    """Return the number of full 24-hour periods from the action to the start of `as_of` (a date or date column).

    This is not a calendar-day difference: on the previous day, an action at 23:00 has age 0 and one at 00:00 has age 1.
    Both timestamps are timezone-naive, so daylight saving time has no effect.
    """
    midnight = (
        midnight_sql(as_of)
        if isinstance(as_of, date)
        else f"CAST({as_of} AS TIMESTAMP_NTZ)"
    )
    return F.expr(f"extract(DAY FROM {midnight} - action_time)")


def decay_weight(age: str) -> Column:
    """Return the exponential decay weight `exp(-age)`, where `age` is in days."""
    return F.expr(f"exp(-({age}))")
