"""Storage layer for jobs: scratch space, plain files and tables."""
