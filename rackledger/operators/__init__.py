"""Domain-independent DataFrame operators. None of them processes an entire group in a single task."""
