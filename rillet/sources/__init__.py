"""Readers: tables, topic frames, source files and JDBC."""
