"""Readers: topics, JSON and text file streams, keyed serving tables and JDBC tables."""
