"""Readers and writers: CSV exports, JDBC tables, the layered catalog and plain folders."""
