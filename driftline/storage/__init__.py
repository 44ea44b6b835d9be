"""Job storage: scratch space, published snapshots and tables that support upserts."""
