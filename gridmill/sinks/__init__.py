"""Sinks for named files, catalog tables and incrementally updated tables."""
