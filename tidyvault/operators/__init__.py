"""Generic DataFrame operators with no customer- or backup-specific logic."""
