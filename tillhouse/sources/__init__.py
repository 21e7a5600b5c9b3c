"""Data sources and storage: the API, landing files, tables and databases."""
