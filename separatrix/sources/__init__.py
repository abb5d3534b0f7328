"""Readers for input tables and delimited files, and writers for results."""
