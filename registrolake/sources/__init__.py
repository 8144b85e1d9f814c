"""Readers: landing tables, delimited files and lines, ZIP members, stored layers, JDBC."""
