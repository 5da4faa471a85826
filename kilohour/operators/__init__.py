"""Domain-agnostic DataFrame operators that never process a long series in a single task."""
