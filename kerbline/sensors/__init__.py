"""Windowed aggregations of temperature sensor readings."""
