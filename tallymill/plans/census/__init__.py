"""Statistics, segmentation and an income model for census data with one row per person."""
