"""Multi-step jobs that read from and write to persistent storage."""
