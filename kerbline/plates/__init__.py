"""Plate recognition accuracy and vehicle identity analysis."""
