"""Wholesale electricity price and demand analytics on Apache Spark.

Monthly feed files are ingested into bronze and cleaned into the silver five-minute series, which
feeds the daily cost fact table, data quality checks, reports and forecasts.
"""

__version__ = "0.1.0"
