"""Incrementally maintained tables. Updates are idempotent, so any batch can be interrupted and replayed."""
