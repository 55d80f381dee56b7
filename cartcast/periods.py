"""Date ranges and the time windows around a forecast cutoff."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sql(day: date) -> str:
    """Format `day` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def midnight_sql(day: date) -> str:
    """Format the start of `day` as a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    @classmethod
    def before(cls, end: date, days: int) -> Period:
        return cls(end - timedelta(days=days), end)

    @classmethod
    def starting(cls, start: date, days: int) -> Period:
        return cls(start, start + timedelta(days=days))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def holds_time(self, column: str = "action_time") -> Column:
        """Return a predicate for timestamps in the period. The column is not cast, which allows predicate pushdown."""
        return F.expr(
            f"{column} >= {midnight_sql(self.start)} AND {column} < {midnight_sql(self.end)}"
        )

    def holds_date(self, column: str) -> Column:
        """Return a predicate for dates in the period."""
        return F.expr(
            f"{column} >= {date_sql(self.start)} AND {column} < {date_sql(self.end)}"
        )


@dataclass(frozen=True)
class Cutoff:
    """The midnight boundary between observed data and the forecast horizon, with the windows around it.

    Features only use data before `day`; labels only use data from `day` onwards.
    """

    day: date
    history_start: date
    feature_days: int = 39
    candidate_days: int = 20
    label_days: int = 7

    def __str__(self) -> str:
        return f"{self.day}_since_{self.history_start}_f{self.feature_days}_c{self.candidate_days}_l{self.label_days}"

    @property
    def history(self) -> Period:
        """The window used to compute conversion ratios."""
        return Period(self.history_start, self.day)

    @property
    def features(self) -> Period:
        """The window used to compute counts, shares and review rates."""
        return Period.before(self.day, self.feature_days)

    @property
    def candidates(self) -> Period:
        """The window in which a user-SKU pair must have an action to be scored."""
        return Period.before(self.day, self.candidate_days)

    @property
    def labels(self) -> Period:
        """The window for which purchases are predicted."""
        return Period.starting(self.day, self.label_days)

    def shifted(self, steps: int) -> Cutoff:
        """Return the cutoff `steps` label windows later, or earlier if `steps` is negative."""
        return replace(self, day=self.day + timedelta(days=steps * self.label_days))
