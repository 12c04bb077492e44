"""Structured Streaming forms of the jobs: incremental word counts, balances,
latest-value tables and retracting aggregates, with checkpointed state and
replay-safe sinks."""
