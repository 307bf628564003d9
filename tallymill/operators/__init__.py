"""Generic, table-agnostic DataFrame operators.

All assume heavy skew (one key may hold a third of all rows) and never send a whole group to one
task.
"""
