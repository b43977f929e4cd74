"""Deterministic test data of any size that satisfies all primary and foreign key constraints."""
