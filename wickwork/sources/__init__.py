"""Readers and writers for tables, candle files, endpoint pages, the warehouse and databases."""
