"""Incremental loads that read the raw-answer tables as file streams."""
