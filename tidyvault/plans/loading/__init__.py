"""Ingestion of customer records into the raw layer and loading into the clean table."""
