"""Reports on speeds, tickets and offenders for analysts."""
