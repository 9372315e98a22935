"""Declarative data quality tests and table audits."""
