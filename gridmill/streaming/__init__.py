"""Structured Streaming jobs. Each job stores its tables and checkpoint in one folder and resumes from it."""
