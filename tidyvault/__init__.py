"""Customer data cleansing, audited loads and table backups on Apache Spark."""

__version__ = "0.1.0"
