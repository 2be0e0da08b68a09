"""Whole detector jobs composed from the operators."""
