"""Storage I/O for the database, CSV files, the lake and persisted tables."""
