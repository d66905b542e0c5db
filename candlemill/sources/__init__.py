"""Readers and writers for input tables, stored tables and folders of text files."""
