"""Data sources and sinks: the API, the registry, files and stored tables."""
