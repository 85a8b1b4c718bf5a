"""Data quality reports for customer records: failure types, frequencies, sources and trends."""
