"""Ingestion of downloaded files into raw tables: version tracking, validation and exactly-once loading."""
