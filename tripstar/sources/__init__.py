"""Readers and writers for input tables, trip files, the Parquet warehouse and databases."""
