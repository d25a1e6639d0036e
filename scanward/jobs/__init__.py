"""Idempotent batch jobs that take DataFrames and write tables to an output directory."""
