"""Default dates and times, all UTC.

Jobs take their run time as ``as_of`` instead of reading the system clock, so every run is reproducible. The CLI
passes the current time; these defaults match the sample extract.
"""

from datetime import date, datetime, timedelta

EXTRACT_TIME = datetime(2026, 3, 12, 20, 30)
HISTORY_START = date(2025, 12, 15)
POLLING_START = date(2026, 3, 5)

# Day shift boundaries, as offsets from midnight.
SHIFT_START = timedelta(hours=6)
SHIFT_END = timedelta(hours=18)

# Number of most recent complete weeks held out for evaluation. Models are trained on earlier data.
HOLDOUT_WEEKS = 2


def get_holdout_start(as_of: datetime, holdout_weeks: int) -> date:
    """Return the Monday on which the holdout period starts."""
    return as_of.date() - timedelta(days=as_of.weekday(), weeks=holdout_weeks)
