"""Example queries for the general-purpose operators."""
