"""Create, restore and verify full and differential backups of a named set of tables."""
