"""Default accounting period for jobs.

The dates are fixed rather than read from the system clock so that reruns are reproducible.
"""

from datetime import date, datetime

REPORTING_YEAR = 2026

# The last closed day. As-of jobs ignore receipts dated and plan versions effective after the as-of
# date, but keep those with a null date. Deals always reflect their latest correction.
AS_OF = date(2026, 6, 30)

# Only activity forms submitted strictly after this timestamp are included.
ACTIVITY_CUTOFF = datetime(2026, 1, 1)

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)
