"""Batch jobs that read their inputs, run the operators and commit the results. All are idempotent."""
