"""Readers and writers for typed tables, raw CSV exports, CSV reports and persisted tables."""
