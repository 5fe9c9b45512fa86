"""Readers for tables and raw log files, and report sinks."""
