"""Readers and writers for input tables, text file directories, exports and persisted tables."""
