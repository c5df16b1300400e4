"""Readers for documents, decoder output and previous exports."""
