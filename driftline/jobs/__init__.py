"""Job entry points. Each takes directory paths, runs one step of the daily workflow and returns its output.

Paths may be local or on cluster storage. Every job is also a CLI subcommand: ``python -m driftline --help``.
"""
