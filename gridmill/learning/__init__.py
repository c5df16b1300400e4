"""Models trained on reviewed rows and table headers for cases where fixed heuristics are unreliable."""
