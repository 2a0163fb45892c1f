"""Ingestion of JSON messages into tables and topics."""
