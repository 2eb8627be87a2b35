"""Proposed resolutions for invoices that strict matching leaves unmatched or matches more than once."""
