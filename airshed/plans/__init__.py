"""Batch jobs that read and write the storage layers of a `Lake`. Every job is safe to rerun."""
