"""Streaming jobs that keep claim totals and claim quality counts current."""
