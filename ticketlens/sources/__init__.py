"""Reading raw sources and landing spreadsheet exports."""
