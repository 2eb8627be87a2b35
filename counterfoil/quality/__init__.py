"""Data quality checks on the feeds and the reconciliation: invalid, dropped and double-counted rows."""
