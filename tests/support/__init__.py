"""Test data builders, comparison helpers and single-machine reference implementations."""
