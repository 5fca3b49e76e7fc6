"""Incrementally loaded tables that preserve the history a full refresh would discard."""
