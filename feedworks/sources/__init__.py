"""Readers: text files, JSON Lines, message topics, catalogs, JDBC and cells."""
