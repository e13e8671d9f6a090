"""Data sources and sinks: input tables, files, the output store and databases."""
