"""Brute-force reference implementations of the queries: slow, sequential and sharing no code with the library."""
