"""Data quality checks that gate builds, and monitors for the feed and the stored time series."""
