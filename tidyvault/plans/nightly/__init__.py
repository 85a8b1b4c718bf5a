"""End-to-end nightly pipeline: load, back up and publish reports."""
