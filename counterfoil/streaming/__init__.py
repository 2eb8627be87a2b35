"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive.

Suppliers report months late and late data must not be dropped, so no job sets a watermark. Each
job checkpoints to its warehouse and resumes from there without losing or duplicating rows.
"""
