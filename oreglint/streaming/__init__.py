"""Structured Streaming jobs that keep the texts table and the daily rollup current."""
