"""Default job parameters: the dates and arms of the new-feed experiment."""

from datetime import UTC, date, datetime

from liftwatch.periods import Period

AS_OF = datetime(2023, 1, 15, 11, tzinfo=UTC)

PRE_EXPERIMENT_WEEK = Period.days("2022-12-25", "2022-12-31")
EXPERIMENT_WEEK = Period.days("2023-01-01", "2023-01-07")

UNTREATED_PAIR = (2, 3)
MAIN_PAIR = (1, 2)
PAIRS = ((0, 3), MAIN_PAIR)

# Midnight cutoffs that split rows into delivery batches by arrival time.
DELIVERY_CUTOFFS = (date(2023, 1, 7), date(2023, 1, 8))
