"""Readers for source tables, CSV feeds and device messages, and storage for job output tables."""
