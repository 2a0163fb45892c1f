"""Live tables and alerts streamed from the telemetry and verdict topics."""
