"""functions of sheetsmith."""
