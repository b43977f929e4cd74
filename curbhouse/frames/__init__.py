"""Domain-independent DataFrame utilities that tolerate key skew."""
