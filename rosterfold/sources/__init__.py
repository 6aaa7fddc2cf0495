"""Readers and writers for Parquet tables, CSV inputs, JSON exports and the warehouse."""
