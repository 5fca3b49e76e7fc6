"""Orchestration jobs: extraction, full refresh, copying results and running user-supplied statements."""
