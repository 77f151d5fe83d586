"""Readers and writers for dumps, link files, tables, reports and mutable tables."""
