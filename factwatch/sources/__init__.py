"""Data sources and sinks: input tables, export files and stored tables."""
