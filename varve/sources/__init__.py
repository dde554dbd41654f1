"""Readers and writers for feed archives, the landing zone and stored tables."""
