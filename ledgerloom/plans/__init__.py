"""Batch jobs and the named queries over a folder of delivered tables."""
