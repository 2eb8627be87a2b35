"""Reconcile a buyer's purchase ledger with the invoices that suppliers report to the tax portal."""

__version__ = "0.1.0"
