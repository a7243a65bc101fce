"""Readers and writers for input tables, directories, zip archives, JSON Lines and data lake tables."""
