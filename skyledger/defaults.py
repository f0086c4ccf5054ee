"""Default dates for the built-in jobs. No job reads the system clock."""

from datetime import date, datetime

AS_OF = datetime(2024, 10, 27, 1, 1)
"""Reference timestamp for maintenance and for forward-looking reports."""

HOLDOUT_START = date(2024, 10, 24)
"""First day of the holdout period. Models are trained on earlier days and evaluated from this day onwards."""
