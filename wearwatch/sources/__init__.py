"""Readers and writers for tables, CSV files, uploads and API request logs."""
