"""Approximate, sketch-based queries that accept a bounded error to avoid shuffling the feeds."""
