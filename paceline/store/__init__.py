"""Persistent storage for training history, with its update and maintenance operations."""
