"""Continuous loads: source rows loaded as they arrive, micro-batch by micro-batch."""
