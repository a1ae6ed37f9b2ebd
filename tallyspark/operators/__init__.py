"""Analyses: each takes DataFrames and returns a DataFrame built from Spark expressions."""
