"""Input sources: folders of spreadsheet files, or the same folders ingested as landing tables."""
