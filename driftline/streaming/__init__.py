"""Streaming support: running and resuming queries, stateful operators and historical replay."""
