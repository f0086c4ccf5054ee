"""Shared skew-tolerant DataFrame operators that do not require all rows for a key to fit in one task."""
