"""Storage I/O for input tables, persisted tables, CSV, JSON, files and databases."""
