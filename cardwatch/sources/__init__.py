"""Readers of the raw tables and CSV exports, and the table, CSV and feed sinks."""
