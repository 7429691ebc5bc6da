"""Readers and writers for feed endpoints, data lake zones, tables and the SQL warehouse."""
