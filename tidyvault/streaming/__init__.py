"""The customer and backup jobs as Structured Streaming queries.

These jobs accept arbitrarily late data, so they use no event-time watermark. Per-key state is a few
numbers in Spark's state store, and the cost of a micro-batch depends only on its own size, not on
the size of the stored tables.

Each write is tagged with its micro-batch, which a table commits only once. Together with Spark's
offset log this makes every job exactly-once across restarts, crashes and replays.
"""
