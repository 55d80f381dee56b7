"""Default cutoff dates for the jobs."""

from datetime import date

from cartcast.periods import Cutoff

# Cutoffs for the forecast week and the latest week with known purchases.
CURRENT_CUTOFF = Cutoff(day=date(2018, 4, 16), history_start=date(2018, 2, 1))
PREVIOUS_CUTOFF = CURRENT_CUTOFF.shifted(-1)


def get_weekly_cutoffs(last_cutoff: Cutoff, count: int) -> list[Cutoff]:
    """Return `count` consecutive cutoffs ending with `last_cutoff`."""
    return [last_cutoff.shifted(offset) for offset in range(1 - count, 1)]
