"""Column expressions that run in the JVM and are independent of the session time zone.

Functions ending in `_sql` return the equivalent SQL expression string, for use in catalog views.
"""
