"""Whole runs and per-result jobs over a folder of pricing tables."""
