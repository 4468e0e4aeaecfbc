"""Readers and parsers of the landed feeds."""
