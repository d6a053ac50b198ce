"""Readers for input data with explicit schemas, and storage for job output tables."""
