"""Batch jobs that read and validate inputs and write outputs to a directory."""
