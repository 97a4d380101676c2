"""Batch jobs that take source DataFrames, write outputs and return results for reporting."""
