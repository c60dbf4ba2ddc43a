"""Readers, writers, validation and ingestion of raw tables."""
