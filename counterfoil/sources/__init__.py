"""Data sources: folders of export files and tables of previously ingested rows."""
