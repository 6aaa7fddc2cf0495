"""Utilities for the Spark session, the shared file system and scratch storage."""
