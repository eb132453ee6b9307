"""Readers and writers: landed tables, the airport file, API responses, catalog tables."""
