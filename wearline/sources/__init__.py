"""Readers and writers for input tables, incoming CSV files, JSON requests, models, reports and stored results."""
