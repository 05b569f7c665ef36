"""Composite computations built from the operators."""
