"""Statistical models fitted on the snapshot and history tables."""
