"""Domain-agnostic, skew-safe DataFrame operators. None of them collects all rows for a key in a single task."""
