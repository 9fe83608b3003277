"""stridewise: activity and equipment analytics on Spark.

Lands raw activity dumps and gear detail fetches, refines them into typed
silver tables (deduplicated activities, type-2 gear wear history), publishes a
star schema (activity fact, gear wear fact, gear, snapshot and calendar
dimensions) and answers measure questions over it with ordinary DataFrame,
SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
