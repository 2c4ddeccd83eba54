"""streaming of sheetsmith."""
