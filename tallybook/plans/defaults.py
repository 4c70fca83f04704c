"""Default reporting period for the analyses."""

from datetime import date

# The reporting year and its last day.
REPORT_YEAR = 2020
YEAR_END = date(REPORT_YEAR, 12, 31)

# The as-of date: histories are forward-filled through this date and no further.
REPORT_DATE = date(2021, 6, 30)
