"""Reusable DataFrame operators that return DataFrames or small sets of fitted statistics."""
