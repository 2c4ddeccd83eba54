"""plans of sheetsmith."""
