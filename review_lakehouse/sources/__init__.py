"""Readers and writers for delimited files, tables, message topics and the catalog."""
