"""Supplier master data, filing compliance and ledger-to-portal gap analysis."""
