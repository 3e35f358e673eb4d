"""Readers and writers: stored tables, the stage, the catalog CSV, JSON files."""
