"""Reusable DataFrame transformations. Column names are passed as plain SQL identifiers."""
