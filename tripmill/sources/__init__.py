"""Readers and writers for input tables, CSV files, report folders, SQL views and stored tables."""
