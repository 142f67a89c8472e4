"""Scalable query plan utilities: size checks, skew handling, lineage truncation and connected components."""
