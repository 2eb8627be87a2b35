"""Sinks for user-facing output: reports, spreadsheets and supplier statements, all written on the executors."""
