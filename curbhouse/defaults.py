"""Default parameters for the built-in queries.

Dates are fixed rather than read from the system clock, so results are reproducible.
"""

from datetime import date

AS_OF = date(2025, 12, 15)
REGULARS_SINCE = date(2023, 1, 1)

SNAPSHOT_DATE = date(2025, 12, 31)
NEXT_SNAPSHOT_DATE = date(2026, 1, 15)

FLAGSHIP_TRUCK = "Varnok's Night Hatch"
DONUT_TRUCK = "Ms. Ombrel's Dough Van"
DONUT_PATTERN = "donut|doughnut"

SPRING_FIRST_DAY = date(2025, 3, 10)
SPRING_LAST_DAY = date(2025, 6, 20)

# Training data cutoff (inclusive) for each model.
FORECAST_CUTOFF = date(2025, 12, 3)
RETURN_CUTOFF = date(2025, 10, 2)
RECOMMENDATION_CUTOFF = date(2025, 6, 30)
