"""Validate room and student data, load it into tables or a database, and build four reports."""
