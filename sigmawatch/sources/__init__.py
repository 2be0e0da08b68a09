"""Readers and validators for the monitoring tables, and synthetic sources."""
