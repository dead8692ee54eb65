"""Readers and writers: landing NDJSON, layer tables and table folders."""
