"""Test data builders. All generated data is synthetic, including the corrupt text and files."""
