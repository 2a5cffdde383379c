"""Declared table schemas, readers for the star schema and table sinks."""
