"""Scheduled batch jobs. Each one is safe to interrupt and rerun."""
