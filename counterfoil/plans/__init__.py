"""End-to-end reconciliation pipeline: load, clean, match, summarise, store and publish."""
