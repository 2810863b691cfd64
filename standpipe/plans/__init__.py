"""Batch jobs.

Transformations are named after their output, and take and return DataFrames. The matching ``run_``
entry point takes a session and a data directory, reads the stored tables, and writes any outputs.
"""
