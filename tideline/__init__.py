"""tideline: event analytics on Spark for stored tables and live streams.

Every operator is a function from DataFrame to DataFrame.  Order-dependent
work (running totals, count windows, event patterns, timers) is expressed as
joins, aggregates and window functions over bounded buckets, so a key that
holds a large share of all rows is still spread over many tasks.
"""

__all__ = ["session", "sources", "functions", "plans", "operators", "streaming", "jobs"]
