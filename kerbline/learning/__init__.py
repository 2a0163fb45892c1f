"""Machine learning models trained on telemetry, verdicts and clerk reviews."""
