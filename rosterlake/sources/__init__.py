"""Data sources and sinks: extracts, drop folders, topics, tables and databases."""
