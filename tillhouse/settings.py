"""Shared job defaults. Each can be overridden by an argument."""

from datetime import datetime

# Jobs use a single `as_of` timestamp instead of the system clock, so runs are reproducible.
EXTRACT_TIME = datetime(2025, 6, 30, 12)

# Number of days in the reporting calendar, which ends on the run date.
CALENDAR_DAYS = 730

# Random seed for generated tables, samples and models.
SEED = 42
