"""Element-wise, row-wise and sequence queries on a table of integer matrices."""
