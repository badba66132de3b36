"""Batch jobs that read from an input path and write datasets to an output path."""
