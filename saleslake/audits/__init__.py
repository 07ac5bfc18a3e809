"""Data quality checks for the source, the staged extracts and the lake."""
