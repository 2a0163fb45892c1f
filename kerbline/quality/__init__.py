"""Data quality checks for the telemetry feed, stored verdicts and photo evidence."""
