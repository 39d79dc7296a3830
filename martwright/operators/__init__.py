"""Skew-safe DataFrame operators that Spark does not provide for plain file-based tables."""
