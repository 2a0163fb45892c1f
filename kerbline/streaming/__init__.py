"""Run Structured Streaming jobs over message topics."""
