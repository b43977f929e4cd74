"""Data quality: the quality gate, key audits, value rules, delivery checks, profiling and diffs."""
