"""Batch jobs that compose operators and models, validate the output and write it. All are safe to rerun."""
