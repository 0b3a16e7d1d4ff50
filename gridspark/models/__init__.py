"""DataFrame transformations for the silver series, the daily cost fact and the region dimension."""
