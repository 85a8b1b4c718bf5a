"""Backup monitoring: the attempt log, alerts, the catalog of completed backups, and forecasts."""
