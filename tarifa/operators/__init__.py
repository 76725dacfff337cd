"""DataFrame-to-DataFrame pricing operators, grouped by stage."""
