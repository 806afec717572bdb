"""Continuous ingest and statistics over rating events."""
