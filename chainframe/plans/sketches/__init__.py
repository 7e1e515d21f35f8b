"""Approximate queries with known error bounds, using sketches far smaller than the ledger."""
