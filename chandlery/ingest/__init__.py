"""Ingest delivered CSV and JSON files into bronze tables, quarantining unreadable input."""
