"""Restartable batch jobs that persist their results to the given paths."""
