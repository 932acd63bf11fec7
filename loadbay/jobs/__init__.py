"""Batch jobs that move data from a source to a sink and are safe to rerun after a failure."""
