"""Declared schemas, readers for the source tables and writers for stored stages."""
