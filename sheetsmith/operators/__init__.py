"""operators of sheetsmith."""
