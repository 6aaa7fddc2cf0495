"""Batch jobs that each read a warehouse, apply operators and commit one transaction."""
