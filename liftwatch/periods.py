"""UTC time intervals. Jobs take a period or run time as input and never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimestampLike = datetime | date | str


def as_utc(value: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Timezone-naive values are assumed to be UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, stop)``; ``None`` leaves that end unbounded."""

    start: datetime | None = None
    stop: datetime | None = None

    @classmethod
    def days(cls, first_date: TimestampLike, last_date: TimestampLike) -> Period:
        """Return a period of whole UTC days, inclusive of both dates."""
        start = as_utc(as_utc(first_date).date())
        stop = as_utc(as_utc(last_date).date()) + DAY
        if stop <= start:
            raise ValueError(
                f"the period ends on {last_date}, before it starts on {first_date}"
            )
        return cls(start, stop)

    @classmethod
    def days_before(cls, as_of: TimestampLike, days: int = 7) -> Period:
        """Return the last ``days`` complete days, ending with the day before ``as_of``."""
        as_of_date = as_utc(as_of).date()
        return cls.days(as_of_date - days * DAY, as_of_date - DAY)

    @classmethod
    def until(cls, stop: TimestampLike) -> Period:
        """Return a period covering all history before ``stop``."""
        return cls(None, as_utc(stop))

    @classmethod
    def closed_bins(
        cls, as_of: TimestampLike, bin_size: timedelta = QUARTER_HOUR
    ) -> Period:
        """Return the period from the start of the previous day to the end of the last complete bin at ``as_of``."""
        as_of_utc = as_utc(as_of)
        return cls(
            as_utc(as_of_utc.date()) - DAY, as_of_utc - (as_of_utc - EPOCH) % bin_size
        )

    @property
    def first_date(self) -> date:
        return self.start.date()

    @property
    def last_date(self) -> date:
        return (self.stop - MICROSECOND).date()

    def steps(self, interval: timedelta) -> list[datetime]:
        """Return timestamps spaced ``interval`` apart, from ``start`` (inclusive) to ``stop`` (exclusive)."""
        num_steps = (self.stop - MICROSECOND - self.start) // interval + 1
        return [self.start + index * interval for index in range(num_steps)]

    def dates(self) -> list[date]:
        return [
            day_start.date()
            for day_start in Period.days(self.first_date, self.last_date).steps(DAY)
        ]

    def reaching_back(self, days: int) -> Period:
        """Return this period extended by a lookback of ``days`` days."""
        return Period(self.start - days * DAY, self.stop)

    def previous(self) -> Period:
        """Return the period of equal length that ends where this one starts."""
        return Period(self.start - (self.stop - self.start), self.start)

    def following(self) -> Period:
        """Return the period of equal length that starts where this one ends."""
        return Period(self.stop, self.stop + (self.stop - self.start))

    def holds(self, column: str) -> str:
        """Build a SQL predicate restricting a timestamp column to this period. Supports predicate pushdown."""
        conditions = [f"{column} IS NOT NULL"]
        if self.start:
            conditions.append(f"{column} >= TIMESTAMP '{self.start.isoformat()}'")
        if self.stop:
            conditions.append(f"{column} < TIMESTAMP '{self.stop.isoformat()}'")
        return f"({' AND '.join(conditions)})"

    def holds_date(self, column: str) -> str:
        """Build a SQL predicate restricting a date column to the dates that overlap this period."""
        conditions = [f"{column} IS NOT NULL"]
        if self.start:
            conditions.append(f"{column} >= DATE '{self.first_date}'")
        if self.stop:
            conditions.append(f"{column} <= DATE '{self.last_date}'")
        return f"({' AND '.join(conditions)})"

    def __str__(self) -> str:
        return f"{self.first_date if self.start else ''}..{self.last_date if self.stop else ''}"


ALL_TIME = Period()
