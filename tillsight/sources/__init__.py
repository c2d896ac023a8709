"""Reading tables and spreadsheets, and publishing tables."""
