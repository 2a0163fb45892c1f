"""Readers for tables, text files and message topics, and decoding of messages into records."""
