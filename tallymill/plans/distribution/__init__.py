"""Distribution statistics for a numeric sample, and comparison against a benchmark value."""
