"""Readers of raw tables and writers/readers of published reports."""
