"""sources of sheetsmith."""
