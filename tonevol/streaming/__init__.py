"""Incremental and streaming forms of the feed jobs."""
