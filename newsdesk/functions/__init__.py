"""Column-level building blocks (no actions, no I/O)."""
