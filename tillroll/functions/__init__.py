"""Column-level building blocks: exact money arithmetic, rounding and hashing."""
