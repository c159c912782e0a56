"""Default timestamps for jobs. Fixed values keep results reproducible."""

from datetime import datetime

AS_OF = datetime(2026, 1, 22)
PAST_SNAPSHOT_AT = datetime(2025, 7, 1)
FORECAST_CUTOFF = datetime(2025, 10, 1)
CLASSIFIER_CUTOFF = datetime(2025, 1, 1)
