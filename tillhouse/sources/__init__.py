"""Data sources and sinks: input tables, CSV directories, streams and the warehouse."""
