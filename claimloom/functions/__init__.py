"""Reusable column expressions for value-level transformations."""
