"""Reusable DataFrame operators; each takes and returns DataFrames and a ``keys`` list."""
