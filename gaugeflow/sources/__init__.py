"""Data sources and sinks: input tables, raw payload parsers and output tables."""
