"""Business rules shared by all jobs."""

from datetime import UTC, datetime, time

# Scheduled time (UTC) of the daily loads and reports.
DAILY_RUN_AT = time(7)

# Jobs never read the system clock, so reruns are reproducible. Queries over an extract
# use this as-of time by default.
DEFAULT_RUN_TIME = datetime(2024, 10, 1, 7, tzinfo=UTC)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()

# Status values for employment periods and leave records.
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
CANCELLED = "CANCELLED"

# Valid ranges for feed values (inclusive).
AGE_RANGE = (1, 99)
QUOTA_YEAR_RANGE = (2000, 2100)

# Leave thresholds, as percentages of working days and of the yearly quota respectively.
HEAVY_LEAVE_PERCENT = 8
QUOTA_ALERT_PERCENT = 80

# A flagged message counts as a strike for 31 days. Each strike reduces the salary by 10%, and
# the tenth strike terminates employment. Strikes are recomputed every seven minutes.
STRIKE_WINDOW_DAYS = 31
STRIKE_SALARY_FACTOR = 0.9
STRIKE_LIMIT = 10
STRIKE_CYCLE_MINUTES = 7
