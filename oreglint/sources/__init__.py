"""Readers for the landed tables, with declared schemas, and the sinks the jobs write."""
