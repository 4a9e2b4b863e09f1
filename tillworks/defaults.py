"""Default business dates, used when the caller does not provide any.

No model reads the wall clock, so output is deterministic for the same input and dates. Scheduled runs pass
their own dates.
"""

from datetime import date, datetime, time

LOAD_TIME = time(6)
AS_OF = datetime(2024, 6, 28, 6)
DAY_BEFORE = datetime(2024, 6, 27, 6)
QUARTER_BEFORE = datetime(2024, 3, 28, 6)
LAST_FULL_BUILD = date(2024, 6, 21)
MERGE_RUN_TIMES = (
    datetime(2024, 6, 29, 6),
    datetime(2024, 6, 30, 6),
    datetime(2024, 7, 8, 6),
)
ARCHIVE_CUTOFF = datetime(2024, 1, 1)
TRAINING_CUTOFF = datetime(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)
SNAPSHOT_DATES = (
    *(date(2023, month, 1) for month in range(7, 13)),
    *(date(2024, month, 1) for month in range(1, 7)),
)
