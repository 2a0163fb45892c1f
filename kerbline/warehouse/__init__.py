"""Load and maintenance jobs for the verdict warehouse."""
