"""Readers and writers for input tables, raw export files and persisted outputs."""
