"""File, topic, table and console sinks. Writes to storage are idempotent per commit ID."""
