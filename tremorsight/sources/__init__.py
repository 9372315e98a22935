"""Readers and parsers for the raw tables, dump files, manifests, earthquake feeds and API responses."""
