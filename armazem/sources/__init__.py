"""Input sources: typed tables, raw files and the postal API call log."""
