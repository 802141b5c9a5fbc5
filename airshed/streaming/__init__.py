"""Structured Streaming jobs that incrementally update tables.

Late readings are never dropped, so no job sets a watermark. Unbounded state is kept in partitioned
tables instead of the state store, and each micro-batch reads only the dates or hours it affects.
Every job can be stopped at any point and restarted from the same state folder.
"""
