"""Structured Streaming jobs over the live feeds.

Messages may be duplicated or arrive days late, and must still be counted exactly once. A watermark
would drop late data, and a state store without one would grow unbounded. Each job therefore keeps
its state in its own date-partitioned tables, and a micro-batch reads only the affected partitions.
The results do not depend on lateness, arrival order, batching or restarts.
"""
