"""Data sources: the feed portal, its download log, bronze and the other input tables."""
